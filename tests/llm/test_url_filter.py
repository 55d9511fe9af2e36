import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from faultsift.llm.url_filter import (
    MAX_TRIE_BYTES,
    RuleTrie,
    apply_url_rules,
    build_rule_table,
)
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.cases import (
    CONFLICTING_COLUMNS,
    ascii_lower,
    table,
    row_counts,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("url", "host", "path", "rule", "verdict")
parametrize_trie_and_join = pytest.mark.parametrize(
    "limit", [MAX_TRIE_BYTES, 0], ids=["trie", "join"]
)


def reference_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


@parametrize_trie_and_join
def test_example_urls_get_expected_verdicts(spark, limit):
    long_path = "/en" + "/x" * 200_000
    expected = [
        (
            "https://M.Example.NET/en/1?x=/de/",
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("x://É.org/fr/#http://a.net/", "É.org", "/fr/", "org/fr/", "allow"),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        *[("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block")]
        * 2,
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        table(spark, "url string", [row[:1] for row in expected])
    )
    pages_df = pages_df.withColumns({"verdict": lit(7), "host": lit(None)})
    allowlist = ["example.net/en/", "ORG/fr/", None, "/"]
    rules_df = build_rule_table(spark, allowlist, ["net/", "example.com/de/"])
    actual = collect_rows(apply_url_rules(pages_df, rules_df, max_trie_bytes=limit))
    assert Counter(
        tuple(row[name] for name in RESULT_COLUMNS) for row in actual
    ) == Counter(expected)
    assert all(row[name] == "mine" for row in actual for name in CONFLICTING_COLUMNS)


@parametrize_trie_and_join
def test_random_rule_verdicts_match_brute_force(spark, limit):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/a", "/ab", "/b"], k=rng.randint(0, 3)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = ["s://" + "".join(generate_host_and_path()) for _ in range(1500)]
    rules_df = table(
        spark, "rule string, verdict string", [(h + p, v) for h, p, v in rules]
    )
    verdicts_df = apply_url_rules(
        table(spark, "url string", zip(urls)), rules_df, max_trie_bytes=limit
    )
    assert row_counts(verdicts_df.select(*RESULT_COLUMNS)) == Counter(
        reference_verdict(url, rules) for url in urls
    )


def test_tie_breaking_prefers_longer_host_then_block():
    rules = [
        ("c", "/aa", "block"),
        ("b.c", "/", "allow"),
        ("d", "", "block"),
        ("d", "", "allow"),
    ]
    trie = RuleTrie(rules)
    assert trie.longest_match("b.c", "/aa").rule == "b.c/"
    assert trie.longest_match("d", "").verdict == "block"


def test_handles_empty_tables_and_applies_default_verdict(spark):
    pages_df = table(spark, "url string", [("http://a.net/",)])
    empty_rules_df = build_rule_table(spark, [], [])
    verdicts_df = apply_url_rules(pages_df, empty_rules_df, default="block")
    assert row_counts(verdicts_df.select("rule", "verdict")) == {(None, "block"): 1}
    assert "Exchange" not in get_physical_plan(verdicts_df)
    assert (
        collect_rows(
            apply_url_rules(pages_df.limit(0), build_rule_table(spark, ["net"], []))
        )
        == []
    )


def test_rejects_unknown_verdict(spark):
    rules_df = table(spark, "rule string, verdict string", [("net/", "maybe")])
    with pytest.raises(Exception, match="Unknown verdict: maybe"):
        apply_url_rules(table(spark, "url string", []), rules_df)
