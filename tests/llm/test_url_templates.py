"""Tests that URL templates match a recursive reference and detect low-quality sections of synthetic sites."""

import random
import re
import string
from collections import defaultdict

import pytest

from tallygate.llm import queries, url_templates
from tallygate.llm.url_templates import SiteRule, TemplateSettings
from tests.support.data import arrow_table, index_by, collect_rows, sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, good boolean"


def pages(spark, rows):
    """Build a DataFrame from `(url, good)` pairs, with extra columns whose names collide with the operator's."""
    table = arrow_table(
        PAGES_SCHEMA,
        [
            {"page_id": n, "url": url, "good": good}
            for n, (url, good) in enumerate(rows)
        ],
    )
    colliding = [
        f"'clash' AS {name}"
        for name in ("host", "path", "shape", "node", "kept", "verdict", "pages")
    ]
    return (
        spark.createDataFrame(table, PAGES_SCHEMA)
        .selectExpr("*", *colliding)
        .repartition(3)
    )


def split_host_and_path(url):
    *_, rest = (url or "").partition("://")
    host, slash, path = re.split("[?#]", rest)[0].partition("/")
    return (
        "".join(char.lower() if char.isascii() else char for char in host),
        slash + path,
    )


def naive_templates(rows, settings=TemplateSettings()):
    """Return the expected template and purity, keyed by row index. Assumes the URLs contain no hex IDs."""

    def count_labels(page_ids):
        labels = [rows[n][1] for n in page_ids if rows[n][1] is not None]
        return len(labels), sum(labels)

    def build_subtree(page_ids, template, prior, level):
        total, total_good = count_labels(page_ids)
        purity = (total_good + settings.prior_labels * prior) / (
            total + settings.prior_labels
        )
        if level == len(segments[page_ids[0]]):
            return dict.fromkeys(page_ids, (template, pytest.approx(purity)))
        children = defaultdict(list)
        merged = defaultdict(dict)
        templates = {}
        for n in page_ids:
            children[segments[n][level], "/" * (level + 1 < len(segments[n]))].append(n)
        for (segment, slash), child_ids in children.items():
            n_labels, n_good = count_labels(child_ids)
            is_significant = (
                len(child_ids) >= settings.min_pages
                and 0 < n_labels < total
                and 0 < total_good < total
            )
            if is_significant:
                variance = (
                    total_good
                    / total
                    * (1 - total_good / total)
                    * (1 / n_labels + 1 / (total - n_labels))
                )
                difference = n_good / n_labels - (total_good - n_good) / (
                    total - n_labels
                )
                is_significant = (
                    difference**2 / variance >= settings.min_deviations**2 - 1e-9
                )
            merged[
                f"?{min(5 * n_good // n_labels, 4) if is_significant else ''}{slash}"
            ][segment] = child_ids
        for wildcard, group in merged.items():
            child_ids = [n for page_ids in group.values() for n in page_ids]
            is_literal = len(group) == 1 and len(child_ids) >= settings.min_pages
            templates |= build_subtree(
                child_ids,
                template + (min(group) if is_literal else wildcard),
                purity,
                level + 1,
            )
        return templates

    ids_by_host, segments = defaultdict(list), []
    for n, (url, _) in enumerate(rows):
        host, path = split_host_and_path(url)
        ids_by_host[host].append(n)
        segments.append(
            re.split(
                "(?<=/)", re.sub("[0-9]+", "#", path[1:]), maxsplit=settings.levels - 1
            )
        )
    n_labels, n_good = count_labels(range(len(rows)))
    prior = max(n_good / n_labels, settings.min_purity)
    return {
        n: leaf
        for page_ids in ids_by_host.values()
        for n, leaf in build_subtree(page_ids, "/", prior, 0).items()
    }


def naive_verdicts(rows, rules, settings=TemplateSettings()):
    expected = {}
    for n, (template, purity) in naive_templates(rows, settings).items():
        host, path = split_host_and_path(rows[n][0])
        matches = [
            r
            for r in rules
            if (host == r.host or host.endswith("." + r.host))
            and path.startswith(r.path)
        ]
        rule = max(matches, key=lambda rule: len(rule.host + rule.path), default=None)
        verdict = (
            rule.verdict
            if rule
            else "block" if purity.expected < settings.min_purity else "allow"
        )
        base_row = {
            "page_id": n,
            "host": host,
            "path": path,
            "rule": rule and rule.host + rule.path,
        }
        expected[n] = base_row | {
            "verdict": verdict,
            "template": template,
            "purity": purity,
        }
    return expected


def generate_pages(seed, size):
    """Yield synthetic page URLs with their ground-truth quality labels."""
    rng = random.Random(seed)
    sections = {
        "news.test/{lang}/story/{number}/{word}": True,
        "news.test/{lang}/tag/{word}": False,
        "news.test/{lang}/search/{word}": False,
        "forum.test/{word}/posts/{number}": True,
        "forum.test/{word}/calendar/{number}": False,
        "wiki.test/tag/{word}": True,
        "farm.test/{word}.html": False,
    }
    for pattern in rng.choices(list(sections), [6, 1, 1, 3, 1, 2, 1], k=size):
        word = "".join(rng.choices(string.ascii_lowercase, k=8))
        lang = rng.choice(["en", "de", "fr"])
        yield "https://" + pattern.format(
            lang=lang, word=word, number=rng.randrange(10**6)
        ), sections[pattern]


def test_learns_bad_sections_from_noisy_labels_and_blocks_unseen_pages(spark):
    rng = random.Random(0)
    labelled = [
        (url, good ^ (rng.random() < 0.1) if rng.random() < 0.3 else None)
        for url, good in generate_pages(1, 4000)
    ]
    tree = url_templates.learn_templates(pages(spark, labelled))

    unseen = [
        *generate_pages(2, 1000),
        ("https://unknown.test/tag/x", True),
        ("https://farm.test/a/b/c/d/e/f", False),
    ]
    unseen.append(
        ("https://news.test/it/tag/3f2a9c1e-77b0-4c1d-9e55-0a1b2c3d4e5f", False)
    )
    verdicts = index_by(
        "page_id", url_templates.classify_urls(pages(spark, unseen), tree), "verdict"
    )
    assert sum(
        (verdicts[n] == "allow") == good for n, (_, good) in enumerate(unseen)
    ) >= 0.99 * len(unseen)
    assert [verdicts[n] for n in range(1000, 1003)] == ["allow", "block", "block"]
    rejected = set(
        sorted_tuples(tree.templates().filter("purity < 0.5"), "host", "template")
    )
    assert {
        ("news.test", "/?/?0/?"),
        ("forum.test", "/?/calendar/#"),
        ("farm.test", "/"),
    } <= rejected


def test_sample_verdicts_match_reference(spark, sample):
    labels = {
        row["doc_id"]: row["quality"] == 1 and row["toxic"] == 0
        for row in sample.rows("labels")
    }
    urls = [
        url
        for _, url in sorted(
            (row["page_id"], row["url"]) for row in sample.rows("pages")
        )
    ]
    rows = [
        (url, labels.get(int(re.findall("[0-9]+", split_host_and_path(url)[1])[-1])))
        for url in urls
    ]
    assert index_by(
        "page_id", queries.url_verdicts(spark, sample.dir)
    ) == naive_verdicts(rows, queries.SITE_RULES)


def test_edge_case_urls_match_reference(spark):
    urls = [
        None,
        "",
        "no scheme/x",
        "://",
        "x:///only/path",
        "http://org",
        "http://org/",
        "http://forg/",
    ]
    urls += [
        "HTTP://WWW.Example.ORG/en/12?x=/es/",
        "http://example.org/EN/1",
        "http://example.org:80/es/",
    ]
    urls += [
        "a?b://Org/#/",
        "x://İ.COM/de/",
        "http://a.com?/de/",
        "http://a.com/fr/x\ny://b.org/",
    ]
    urls += ["http://a.net" + "/deep" * 5000, "x://a.net//" + "é" * 10**5]
    rows = (
        [(url, n % 3 > 0) for n, url in enumerate(urls)]
        + [("http://a.net/x/y/z/", False)] * 20
        + [*generate_pages(3, 300)]
    )
    pages_df = pages(spark, rows)
    settings = TemplateSettings(levels=3)
    verdicts_df = url_templates.classify_urls(
        pages_df, url_templates.learn_templates(pages_df, settings), queries.SITE_RULES
    )
    assert index_by("page_id", verdicts_df) == naive_verdicts(
        rows, queries.SITE_RULES, settings
    )


def test_empty_tree_blocks_only_by_rule_and_ties_resolve_to_block(spark):
    tree = url_templates.learn_templates(pages(spark, []))
    assert url_templates.classify_urls(pages(spark, []), tree).isEmpty()
    rules = [SiteRule("allow", "a.net", "/"), SiteRule("block", "net", "/xy")]
    verdicts_df = url_templates.classify_urls(
        pages(spark, [("x://a.net/xyz", None), ("x://b.com/", False)]), tree, rules
    )
    assert sorted_tuples(collect_rows(verdicts_df), "page_id", "rule", "verdict") == [
        (0, "net/xy", "block"),
        (1, None, "allow"),
    ]


def test_saved_tree_classifies_new_crawl(spark, out_dir):
    labelled = [
        (f"https://a.example/{section}/{n}", section == "news")
        for section in ("news", "ads")
        for n in range(40)
    ]
    settings = url_templates.TemplateSettings(min_purity=0.6)
    url_templates.learn_templates(
        spark.createDataFrame(labelled, "url string, good boolean"), settings
    ).write(out_dir)
    tree = url_templates.TemplateTree.read(spark, out_dir)
    crawl = [
        "https://a.example/news/900",
        "https://A.example/ads/901?x",
        "https://b.example/ads/1",
        None,
    ]
    verdicts_df = url_templates.classify_urls(
        spark.createDataFrame(enumerate(crawl), "page_id int, url string"), tree
    )
    assert tree.settings == settings
    assert [
        (row.verdict, row.template) for row in verdicts_df.orderBy("page_id").collect()
    ] == [
        ("allow", "/news/#"),
        ("block", "/ads/#"),
        ("allow", None),
        ("allow", None),
    ]
