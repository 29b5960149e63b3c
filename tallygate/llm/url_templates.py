"""Filter URLs by learning which path templates on each host contain low-quality pages.

Each host's paths form a tree, built level by level from aggregates so that no task has to hold an entire host.
Numbers and long hex ids are normalized to `#`. At each node, branches that are infrequent or whose label distribution
is similar to their siblings' are merged, along with their subtrees, into the wildcard `?`. Branches that differ
significantly are bucketed by purity into `?0` to `?4`. A frequent branch that is alone in its group keeps its name.
Neither placeholder can occur in a URL path.

A template's *purity* is its fraction of good labels, smoothed towards the purity of its parent.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallygate.functions.sql import first_match, literal, to_named_columns
from tallygate.functions.text import ascii_lower
from tallygate.llm.corpus import exclude_columns
from tallygate.operators.distributed.joins import skew_join
from tallygate.session import materialize
from tallygate.sinks.folders import Folder

_URL_PATTERN = literal("://([^/?#]*)([^?#]*)")
HOST_EXPR = ascii_lower(f"coalesce(regexp_extract(url, {_URL_PATTERN}, 1), '')")
PATH_EXPR = f"coalesce(regexp_extract(url, {_URL_PATTERN}, 2), '')"

_VARIABLE_PATTERN = literal(
    "(?i)(?<![0-9a-z-])(?=[a-f-]*+[0-9])[0-9a-f-]{16,}+(?![g-z])|[0-9]++"
)
_NORMALIZED_PATH_EXPR = (
    f"regexp_replace(substring({PATH_EXPR}, 2), {_VARIABLE_PATTERN}, '#')"
)
_BANDS = 5
_SUM_EXPRESSIONS = {name: f"sum({name})" for name in ("pages", "labels", "good")}
_NODE_EXPR = f"struct(template, purity, {', '.join(_SUM_EXPRESSIONS)}) AS node"
_VERDICT_COLUMNS = ("host", "path", "rule", "verdict", "template", "purity")
_SUMMARY_FILE = "templates.json"


class SiteRule(NamedTuple):
    """A fixed verdict for the paths that start with `path`, on `host` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


class TemplateSettings(NamedTuple):
    """Settings for template learning.

    min_purity: templates below this purity are blocked.
    min_pages: a segment that occurs in fewer pages is treated as a variable.
    min_deviations: how many standard deviations a branch must differ from its siblings by to be split from them.
    prior_labels: the smoothing weight of the parent's purity, as a number of labels.
    levels: the maximum tree depth. The last level treats the remainder of a path as one segment.
    """

    min_purity: float = 0.5
    min_pages: int = 5
    min_deviations: float = 3.0
    prior_labels: float = 5.0
    levels: int = 8


@dataclass(frozen=True)
class TemplateTree:
    """Learned templates: `hosts` holds each root `node`, and `routes` maps `(parent, step)` to a node at each level."""

    settings: TemplateSettings
    default_purity: float
    hosts: DataFrame
    routes: Sequence[DataFrame]

    def templates(self) -> DataFrame:
        """Return every `host` and `template` with its `purity` and `pages`, `labels` and `good` counts, for review."""
        level_dfs = (df.select("host", "node.*") for df in (self.hosts, *self.routes))
        return reduce(DataFrame.union, level_dfs).distinct()

    def write(self, out_dir: str) -> None:
        """Save the tree to a new folder for classifying later crawls. The summary with the settings is written last."""
        folder = Folder(self.hosts.sparkSession, out_dir)
        for level, df in enumerate([self.hosts, *self.routes]):
            df.write.parquet(f"{folder.uri}/level-{level}")
        summary = {
            "settings": self.settings._asdict(),
            "purity": self.default_purity,
            "depth": len(self.routes),
        }
        folder.write_text(_SUMMARY_FILE, json.dumps(summary))

    @classmethod
    def read(cls, spark: SparkSession, out_dir: str) -> TemplateTree:
        """Load a saved tree. The pages and labels it was learned from are not required."""
        summary = json.loads(Folder(spark, out_dir).read_text(_SUMMARY_FILE))
        hosts, *routes = (
            spark.read.parquet(f"{out_dir}/level-{level}")
            for level in range(summary["depth"] + 1)
        )
        return cls(
            TemplateSettings(**summary["settings"]), summary["purity"], hosts, routes
        )


def label_by_document(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each page's `url` and `good` label, for sites where the last number in a path is the document id.

    A page is good if its document is high quality and not toxic. The label is null if that is unknown.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        *to_named_columns(good="bool_and(quality = 1 AND toxic = 0)")
    )
    doc_id_expr = f"try_element_at(regexp_extract_all({PATH_EXPR}, '[0-9]+', 0), -1)"
    page_docs = pages.selectExpr("url", f"try_cast({doc_id_expr} AS bigint) AS doc_id")
    return skew_join(page_docs, doc_labels, "doc_id", "left").select("url", "good")


def learn_templates(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> TemplateTree:
    """Learn per-host template trees from `(url, good)` rows, where `good` is null for unlabelled pages.

    Rows are not deduplicated. The prior for each host is the corpus-wide purity, floored at `min_purity` so that a
    host with no labels of its own is never blocked.
    """
    by_shape = pages.groupBy(
        *to_named_columns(host=HOST_EXPR, shape=_NORMALIZED_PATH_EXPR)
    )
    paths = materialize(
        by_shape.agg(
            *to_named_columns(
                pages="count(*)", labels="count(good)", good="count_if(good)"
            )
        )
    )
    depth, purity = paths.selectExpr(
        f"max(size({_steps(settings)}))", "try_divide(sum(good), sum(labels))"
    ).first()
    default_purity = 1.0 if purity is None else max(purity, settings.min_purity)

    roots = paths.groupBy("host").agg(
        *to_named_columns(
            **_SUM_EXPRESSIONS, template="'/'", prior=f"{default_purity}D"
        )
    )
    hosts = materialize(
        _with_smoothed_purity(roots, settings).selectExpr("host", _NODE_EXPR)
    )
    paths = skew_join(paths, hosts, "host")
    routes = []
    for level in range(depth or 0):
        paths = materialize(
            _with_level_columns(paths, level, settings).filter("step IS NOT NULL")
        )
        routes.append(materialize(_build_routes(paths, settings)))
        paths = _descend(paths, routes[-1])
    return TemplateTree(settings, default_purity, hosts, routes)


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[SiteRule] = (),
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return the `host`, `path`, matching `rule`, `verdict`, `template` and `purity` for each row's `url`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, purity determines the
    verdict. Each path gets its deepest matching template; an unknown host has no template and is allowed. URLs that
    are null or have no `://` get an empty host and path, and are all classified alike.
    """
    paths = skew_join(
        pages.select(
            *to_named_columns(host=HOST_EXPR, shape=_NORMALIZED_PATH_EXPR)
        ).distinct(),
        tree.hosts,
        "host",
        "left",
    )
    for level, routes in enumerate(tree.routes):
        paths = _descend(_with_level_columns(paths, level, tree.settings), routes)

    rule_conditions = {
        rule: f"endswith('.' || host, {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)})"
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block"),
        )
    }
    rule_cases = [
        (rule.host + rule.path, condition)
        for rule, condition in rule_conditions.items()
    ]
    verdict_cases = [
        (rule.verdict, condition) for rule, condition in rule_conditions.items()
    ]
    low_purity_case = ("block", f"node.purity < {tree.settings.min_purity}D")
    keep_expr = f"struct({', '.join(f'`{name}`' for name in exclude_columns(keep, *_VERDICT_COLUMNS))})"
    urls = pages.select(
        *to_named_columns(
            kept=keep_expr, host=HOST_EXPR, path=PATH_EXPR, shape=_NORMALIZED_PATH_EXPR
        )
    )
    return skew_join(urls, paths, ["host", "shape"]).selectExpr(
        "kept.*",
        "host",
        "path",
        f"string({first_match(*rule_cases, (None, 'true'))}) AS rule",
        f"{first_match(*verdict_cases, low_purity_case, otherwise='allow')} AS verdict",
        "node.template",
        f"coalesce(node.purity, {tree.default_purity}D) AS purity",
    )


def _steps(settings: TemplateSettings) -> str:
    """Return SQL that splits `shape` after each slash. A trailing slash produces an empty final segment."""
    return f"split(shape, '(?<=/)', {settings.levels:d})"


def _with_level_columns(
    paths: DataFrame, level: int, settings: TemplateSettings
) -> DataFrame:
    """Add each path's `parent` template, next `step` and `wildcard`. The last two are null past the end of the path."""
    wildcard_expr = first_match(
        ("?/", f"size({_steps(settings)}) > {level + 1}"), ("?", "step IS NOT NULL")
    )
    step_expr = f"get({_steps(settings)}, {level}) AS step"
    return paths.selectExpr(
        "*", "node.template AS parent", step_expr, f"{wildcard_expr} AS wildcard"
    )


def _with_smoothed_purity(nodes: DataFrame, settings: TemplateSettings) -> DataFrame:
    weight = f"{settings.prior_labels}D"
    return nodes.selectExpr(
        "*",
        f"if(labels = 0, prior, (good + {weight} * prior) / (labels + {weight})) AS purity",
    )


def _build_routes(paths: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Build one level's routes: one per wildcard, and one per step that is not merged into the default wildcard."""
    # Pearson's chi-squared statistic of a branch's labels against those of all its siblings.
    chi_squared_expr = """try_divide(node.labels * pow(double(good) * node.labels - double(labels) * node.good, 2),
        double(labels) * (node.labels - labels) * node.good * (node.labels - node.good))"""
    is_frequent = f"pages >= {settings.min_pages:d}"
    band_expr = f"""if({is_frequent} AND {chi_squared_expr} >= {settings.min_deviations**2}D,
        string(least(good * {_BANDS} DIV labels, {_BANDS - 1})), '')"""
    children = paths.groupBy("host", "parent", "node", "step", "wildcard").agg(
        *to_named_columns(**_SUM_EXPRESSIONS)
    )
    children = children.selectExpr(
        "*", f"replace(wildcard, '?', '?' || {band_expr}) AS merged"
    )

    group_keys = ["host", "parent", "merged"]
    branches = children.groupBy(*group_keys).agg(
        *to_named_columns(
            **_SUM_EXPRESSIONS,
            prior="max(node.purity)",
            sole="CASE WHEN count(*) = 1 THEN max(step) END",
        )
    )
    name_expr = f"coalesce(CASE WHEN {is_frequent} THEN sole END, merged) AS name"
    nodes = _with_smoothed_purity(branches, settings).selectExpr(
        "*", name_expr, "parent || name AS template"
    )
    routes = skew_join(
        children.drop("node"),
        nodes.selectExpr(*group_keys, "name", _NODE_EXPR),
        group_keys,
    )
    return routes.selectExpr(
        "host", "parent", "if(name = wildcard, wildcard, step) AS step", "node"
    ).distinct()


def _descend(paths: DataFrame, routes: DataFrame) -> DataFrame:
    """Advance each path by its exact step, falling back to its wildcard. If neither matches, its node is final."""
    for key, match_column in (("step", "exact"), ("wildcard", "general")):
        paths = skew_join(
            paths,
            routes.toDF("host", "parent", key, match_column),
            ["host", "parent", key],
            "left",
        )
    return paths.selectExpr(
        "* EXCEPT (parent, step, wildcard, exact, general, node)",
        "coalesce(exact, general, node) AS node",
    )
