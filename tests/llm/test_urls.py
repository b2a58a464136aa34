import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cardsift.llm import priors, urls
from cardsift.llm.queries import URL_RULES
from tests.llm import plain
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df, write_files

# All URLs in this file are synthetic.
PAGES = "page_id bigint, url string"
OUTCOMES = "url string, bad boolean"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.COM/en/x?q#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?u=http://b/en/", "example.com", "", None, "allow"),
        ("http://É.net/es/\n1", "É.net", "/es/\n1", "net/es/", "block"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("http:///fr/", "", "/fr/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES, [(None, case[0]) for case in cases])
    )
    result_df = urls.judge_urls(
        pages_df, make_df(spark, OUTCOMES, []), urls.rule_table(spark, URL_RULES)
    )
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_handles_100k_rules_with_ties_and_very_long_url(spark, tmp_path):
    blocklist = "".join(
        f"site{n}.org\nforum.org/user/{n}/ # spam\n" for n in range(50_000)
    )
    rules_dir = write_files(
        tmp_path, {"blocked.txt": f"# a comment\n\n{blocklist}Tie.org/\nb.cc/xy\n"}
    )
    allowlist = [
        ("forum.org", "/"),
        ("tie.org", "/"),
        ("a.b.cc", "/"),
        ("site7.org", "/about"),
    ]
    rules_df = urls.read_rules(spark, f"{rules_dir}/blocked.txt").union(
        urls.rule_table(spark, [urls.Rule(urls.ALLOW, *rule) for rule in allowlist])
    )
    cases = {
        "www.site49999.org": ("site49999.org", "block"),
        "site50000.org/": (None, "allow"),
        "site7.org/about/us": ("site7.org/about", "allow"),
        "forum.org/user/123/posts": ("forum.org/user/123/", "block"),
        "forum.org/user/123": ("forum.org/", "allow"),
        "tie.org/": ("tie.org/", "block"),
        "a.b.cc/xy": ("b.cc/xy", "block"),
        "a." * 200_000
        + "forum.org/user/5/"
        + "x" * 10**6: ("forum.org/user/5/", "block"),
    }
    pages_df = make_df(
        spark, PAGES, [(n, f"http://{url}") for n, url in enumerate(cases)]
    )
    result_df = urls.judge_urls(pages_df, make_df(spark, OUTCOMES, []), rules_df)
    expected = [(n, *outcome) for n, outcome in enumerate(cases.values())]
    assert_same_rows(result_df.select("page_id", "rule", "verdict"), expected)


def test_public_suffix_list_supports_wildcards_and_exceptions(spark, tmp_path):
    suffix_list = "// a comment\n\njp\n*.Kobe.jp\n!city.kobe.jp and a remark\n"
    custom_suffixes_df = urls.read_suffix_list(
        spark, write_files(tmp_path, {"suffixes.dat": suffix_list})
    )
    cases = [
        ("www.shop.com.sg", "com.sg", "shop.com.sg"),
        ("me@other.com.sg.:8080", "com.sg", "other.com.sg"),
        ("com.sg", "com.sg", "com.sg"),
        ("a.b.c.kobe.jp", "c.kobe.jp", "b.c.kobe.jp"),
        ("kobe.jp", "jp", "kobe.jp"),
        ("www.city.kobe.jp", "kobe.jp", "city.kobe.jp"),
        ("a.b.unlisted", "unlisted", "b.unlisted"),
        ("localhost", "localhost", "localhost"),
        ("10.0.0.1:80", "", "10.0.0.1"),
    ]
    hosts_df = make_df(spark, "host string", cases)
    assert_same_rows(
        urls.with_domains(
            hosts_df, urls.common_suffixes(spark).union(custom_suffixes_df)
        ),
        cases,
    )


def test_posteriors_match_python_reference(spark):
    rng, outcomes = random.Random(0), []
    for suffix, base_rate in (("org", 0.2), ("com.sg", 0.7), ("co.id", 0.4)):
        for domain in range(8):
            domain_rate = rng.betavariate(5 * base_rate, 5 * (1 - base_rate))
            for host in range(rng.randint(1, 5)):
                host_rate = rng.betavariate(
                    9 * domain_rate + 0.1, 9.1 - 9 * domain_rate
                )
                host_key = suffix, domain, host
                outcomes += [
                    (host_key, rng.random() < host_rate)
                    for _ in range(rng.randint(1, 30))
                ]
    rows = [
        ("http://h{2}.d{1}.{0}/".format(*host_key), is_bad)
        for host_key, is_bad in outcomes
    ]
    expected = [
        (
            "h{2}.d{1}.{0}".format(*host_key),
            "block" if lower_bound > 0.5 else "allow",
            rate,
            lower_bound,
        )
        for host_key, (rate, lower_bound) in plain.posterior_rates(outcomes).items()
    ]
    labelled_df = make_df(spark, OUTCOMES, rows)
    pages_df = labelled_df.select(lit(0).alias("page_id"), "url").distinct()
    result_df = urls.judge_urls(pages_df, labelled_df).select(
        "host", "verdict", "rate", "lower_bound"
    )
    assert_same_rows(result_df, expected)
    assert {row[1] for row in expected} == {"allow", "block"}


def test_hosts_inherit_domain_reputation(spark, no_broadcast):
    counts_by_host = {f"h{n}.spam.co.uk": (19, 1) for n in range(5)}
    counts_by_host |= {
        f"h{n}.site{m}.co.uk": (1, 19) for n in range(3) for m in range(6)
    }
    counts_by_host |= {
        "unlucky.site0.co.uk": (2, 0),
        "trusted.spam.co.uk": (0, 300),
        "10.0.0.1": (40, 0),
    }
    outcomes = [
        (f"http://{host}/", is_bad)
        for host, (failures, passes) in counts_by_host.items()
        for is_bad in [True] * failures + [False] * passes + [None]
    ]
    expected_verdicts = {
        "h0.spam.co.uk": "block",
        "10.0.0.1": "block",
        "10.9.0.1": "allow",
        "trusted.spam.co.uk": "allow",
        "unlucky.site0.co.uk": "allow",
        "new.site1.co.uk": "allow",
        "new.spam.co.uk": "allow",
        "never-seen.org": "allow",
    }
    pages_df = make_df(
        spark,
        PAGES,
        [(n, f"http://{host}/") for n, host in enumerate(expected_verdicts)],
    )
    rows_by_host = {
        row.host: row
        for row in urls.judge_urls(
            pages_df, make_df(spark, OUTCOMES, outcomes)
        ).collect()
    }
    assert {
        host: row.verdict for host, row in rows_by_host.items()
    } == expected_verdicts
    assert (
        rows_by_host["new.spam.co.uk"].rate > 3 * rows_by_host["new.site1.co.uk"].rate
    )


def test_blocks_unseen_host_of_low_reputation_domain(spark):
    outcomes = [
        (f"http://h{host}.{domain}.org/", page < failures)
        for domain, failures in (("spam", 19), ("fine", 1), ("good", 1))
        for host in range(4)
        for page in range(20)
    ]
    pages_df = make_df(
        spark, PAGES, [(0, "http://me@new.spam.org:81/"), (1, "http://new.fine.org/")]
    )
    result_df = urls.judge_urls(pages_df, make_df(spark, OUTCOMES, outcomes))
    assert_same_rows(
        result_df.select("page_id", "verdict"), [(0, "block"), (1, "allow")]
    )


def test_fit_prior_strength_recovers_true_value(spark):
    rng = np.random.default_rng(0)
    rows = [
        (50, int(failures), 0.25)
        for failures in rng.binomial(50, rng.beta(5, 15, 4000))
    ]
    groups_df = make_df(
        spark, "trials bigint, failures bigint, prior_rate double", rows
    )
    assert priors.fit_prior_strength(groups_df) == pytest.approx(20, rel=0.15)


def test_empty_input_produces_no_verdicts(spark):
    assert urls.judge_urls(
        make_df(spark, PAGES, []), make_df(spark, OUTCOMES, [])
    ).isEmpty()
