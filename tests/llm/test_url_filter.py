import random
import re

from cohortwise.llm.tables import PAGES
from cohortwise.llm.url_filter import RULES_SCHEMA, drop_blocked, classify_urls
from tests.llm import corpora
from tests.llm.corpora import make_df


def reference_url_decision(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(h + p), len(h), h + p, verdict)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, "allow"))


def test_url_classification_matches_brute_force(spark, uncoalesced):
    rng = random.Random(2)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "ab", "a-", "net", "É"], k=rng.randint(1, max_labels))
        )

    def random_path(max_chars):
        return "/" + "".join(rng.choices("x/é\U0010ffff", k=rng.randint(0, max_chars)))

    rules = [
        (random_host(3), random_path(3), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    rules += [("ab.net", "", "block"), ("a.a", "/x", "allow"), ("a.a", "/x", "block")]
    urls = [
        f"https://{random_host(4)}{random_path(4)}{rng.choice(['', '?x/', '#/x'])}"
        for _ in range(2000)
    ]
    urls += [f"http://a.net/x{n}" for n in range(1000)]
    urls += [
        None,
        "",
        "a.net/x",
        "://",
        "HTTP://A.A/x",
        "x://ab.net?/x",
        "x://a.a:80/x://a.a/x",
    ]
    pages = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a", "/", None),
        ("a", "/", "maybe"),
    ]
    classified_df = classify_urls(
        corpora.with_clashing_columns(make_df(spark, pages, PAGES)),
        make_df(
            spark, [*rules, *invalid_rules, ("AB.net", None, "allow")], RULES_SCHEMA
        ),
    )
    assert corpora.has_no_python_udfs(classified_df)
    rows = classified_df.collect()
    expected = [
        (page_id, *reference_url_decision(url, rules)) for page_id, url in pages
    ]
    columns = ("page_id", "host", "path", "rule", "verdict")
    assert corpora.row_multiset(rows, *columns) == corpora.row_multiset(
        expected, *range(5)
    )
    assert len({row.rule for row in rows}) > 30 and corpora.preserves_colliding_columns(
        rows
    )


def test_empty_rules_apply_default_and_preserve_columns(spark):
    pages = make_df(spark, [("http://a.b/", "own")], "url string, host string")
    assert drop_blocked(pages, make_df(spark, [], RULES_SCHEMA)).collect() == [
        ("http://a.b/", "own")
    ]
