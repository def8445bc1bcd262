-- uses: judged_metrics
-- The decodable metrics, each with its incremented value.
SELECT *, ((num::HUGEINT + 1 + 9223372036854775808) % 18446744073709551616 - 9223372036854775808)::BIGINT AS next_num
FROM judged_metrics
WHERE reject_reason IS NULL
