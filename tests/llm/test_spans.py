from collections import Counter
from time import monotonic

from pyspark.sql.functions import col

from faultsift.llm.spans import replace_spans
from tests.llm.cases import table, row_counts

SCHEMA = "text string, n_chars long, spans array<struct<start: int, end: int>>"


def run_replace_spans(spark, cases):
    df = table(spark, SCHEMA, [(text, -1, spans) for text, spans in cases]).repartition(
        2
    )
    return row_counts(replace_spans(df, col("spans"), "#").drop("spans"))


def test_preserves_text_outside_spans(spark):
    cases = [
        ("abc", [(0, 3)], "#"),
        ("abcd", [(0, 1), (1, 2), (3, 4)], "##c#"),
        ("é\U0001f600x\x00\U0001f600y", [(2, 3)], "é\U0001f600#\x00\U0001f600y"),
        ("\ufeffab\ufeff\ufffec", [(2, 3)], "\ufeffa#\ufeff\ufffec"),
    ]
    expected = Counter(
        (expected_text, len(expected_text)) for *_, expected_text in cases
    )
    assert run_replace_spans(spark, [case[:2] for case in cases]) == expected


def test_rows_without_spans_are_unchanged(spark):
    texts = [None, "", "abc"]
    assert run_replace_spans(spark, [(text, []) for text in texts]) == Counter(
        (text, -1) for text in texts
    )


def test_replaces_many_spans_in_long_text_within_time_limit(spark):
    count, line = 100_000, "é " + "x" * 32 + "\n"
    spans = [(i * len(line) + 2, (i + 1) * len(line) - 1) for i in range(count)]
    start_time = monotonic()
    assert run_replace_spans(spark, [(line * count, spans)]) == {
        ("é #\n" * count, 4 * count): 1
    }
    assert monotonic() - start_time < 90
