WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
ngrams AS (
    SELECT
        *,
        lag(word) OVER reading || ' ' || word AS bigram,
        lag(word, 2) OVER reading || ' ' || lag(word) OVER reading || ' ' || word AS trigram
    FROM words
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
),
elsewhere AS (
    SELECT
        doc_id,
        place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS all_words,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS unigrams,
        count(bigram) OVER (PARTITION BY bigram) - count(bigram) OVER (PARTITION BY bigram, doc_id) AS bigrams,
        count(trigram) OVER (PARTITION BY trigram) - count(trigram) OVER (PARTITION BY trigram, doc_id) AS trigrams
    FROM ngrams
),
scores AS (
    SELECT
        doc_id,
        CASE
            WHEN trigrams > 0 THEN trigrams / lag(bigrams) OVER reading
            WHEN bigrams > 0 THEN pow(0.4, least(place, 3) - 2) * bigrams / lag(unigrams) OVER reading
            ELSE pow(0.4, least(place, 3) - 1) * greatest(unigrams, 0.4) / greatest(all_words, 1)
        END AS score
    FROM elsewhere
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
)
SELECT
    doc_id,
    count(score) AS n_words,
    round(coalesce(sum(ln(score)), 0), 4) AS log_score,
    round(exp(-avg(ln(score))), 2) AS perplexity
FROM documents LEFT JOIN scores USING (doc_id)
GROUP BY doc_id
