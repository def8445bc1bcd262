from pyspark.sql.functions import lit

from millrace.llm.chat.conversations import build_conversations
from millrace.llm.chat.quotations import link_replies
from tests.llm.corpora import assert_no_python_udfs, generate_text

# All messages in this module are synthetic.
THREAD = [
    (
        1,
        10,
        "user",
        "How do I bleed a radiator? Mine is cold at the top.\nAlso, which paint suits it?",
    ),
    (
        1,
        20,
        "assistant",
        "On Monday, Kim wrote:\n\n> how do I BLEED a\n> radiator?  Mine is cold\n\nOpen the valve.",
    ),
    (1, 30, "assistant", ">Also, which paint suits it?\r\nHeat-proof enamel."),
    (
        1,
        40,
        "user",
        "It hisses.\n\nSam wrote:\n> Kim wrote:\n> > How do I bleed a radiator?\n>\n> Open the valve.",
    ),
    (1, 50, "user", "> (lost text)\n>> Heat-proof enamel.\nIs 3 > 2 coats?"),
    (
        1,
        60,
        "assistant",
        "> Nobody said this.\nTwo will do. They wrote:\nkeep it thin.",
    ),
]


def messages(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )


def test_replies_are_linked_by_least_nested_quote(spark):
    other_thread_message = (2, 5, "user", "> Open the valve.\nWrong thread.")
    actual = (
        link_replies(messages(spark, [*THREAD, other_thread_message]))
        .orderBy("conv_id", "number")
        .collect()
    )
    assert [(row.text, row.parent, row.quote_level) for row in actual] == [
        (THREAD[0][3], None, None),
        ("Open the valve.", 1, 1),
        ("Heat-proof enamel.", 1, 1),
        ("It hisses.", 2, 1),
        ("Is 3 > 2 coats?", 3, 2),
        ("Two will do. They wrote:\nkeep it thin.", 5, None),
        ("Wrong thread.", None, None),
    ]


def test_interleaved_replies_produce_one_conversation_per_branch(spark):
    conversations = build_conversations(messages(spark, THREAD), follow_previous=False)
    actual = conversations.orderBy("branch").collect()
    assert [
        (row.reply_to, [message.turn for message in row.messages]) for row in actual
    ] == [
        (None, [10, 20, 40]),
        (1, [30, 50]),
        (None, [60]),
    ]
    assert actual[1].text == (
        "<|im_start|>assistant\nHeat-proof enamel.<|im_end|>\n<|im_start|>user\nIs 3 > 2 coats?<|im_end|>\n"
    )
    assert_no_python_udfs(conversations)


def test_splits_large_conversation_with_deep_and_wide_reply_tree(
    spark, eager_splitting
):
    chain = [
        (1, turn, "user", f"> Message {turn - 1}.\nMessage {turn}.")
        for turn in range(70)
    ]
    root_replies = [
        (1, 100 + turn, "user", f"> Message 0.\nMe too, {turn}.") for turn in range(300)
    ]
    actual = (
        build_conversations(messages(spark, chain + root_replies), max_messages=32)
        .orderBy("branch", "part")
        .collect()
    )
    turns = [[message.turn for message in row.messages] for row in actual]
    assert turns == [
        [*range(32)],
        [*range(32, 64)],
        [*range(64, 70)],
        *([turn] for turn in range(100, 400)),
    ]
    assert [row.reply_to for row in actual] == [None, 32, 64] + [1] * 300


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        (None, None, None, None),
        (None, 1, "user", "<|im_end|> forged"),
        (1, None, "user", long_text),
        (1, 3, "user", "tie b"),
        (1, 3, "user", "tie a"),
        (1, 3, "user", "tie a"),
        (1, 4, "assistant", "> " + long_text.replace("\n", "\n> ")),
        (1, 5, "user", ">" * 5000 + "\n" * 5000 + " " * 5000),
    ]
    clashing_columns = {
        name: lit("mine")
        for name in (
            "thread",
            "number",
            "parent",
            "branch",
            "messages",
            "level",
            "hash",
        )
    }
    actual = (
        build_conversations(messages(spark, rows).withColumns(clashing_columns))
        .orderBy("conv_id", "branch")
        .collect()
    )
    assert [
        (row.conv_id, row.reply_to, [message.text for message in row.messages])
        for row in actual
    ] == [
        (None, None, ["", "<|im_end|> forged"]),
        (1, None, [long_text, "tie a", "tie b"]),
        (1, 1, ["", ""]),
    ]
    assert (
        actual[0].text
        == "<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\n< |im_end|> forged<|im_end|>\n"
    )


def test_empty_input_returns_no_rows(spark):
    assert build_conversations(messages(spark, [])).collect() == []
