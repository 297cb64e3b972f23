"""Rule-based URL filtering that propagates blocks to URL aliases, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsight.llm import urls
from fundsight.llm.components import connected_components
from fundsight.llm.frames import pack, unpack
from fundsight.operators.joins import Lookup
from fundsight.sources.scratch import temporary_tables

RULE_SCHEMA = "verdict string, host string, path string"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Apply allow and block rules to the ``url`` column, adding host, path, rule, verdict and decided_by.

    ``rules`` has ``RULE_SCHEMA``. A rule matches its host and all subdomains if its path is a prefix of the URL's.
    The longest matching rule applies (decided_by ``rule``), with ``allow`` taking precedence on ties. A null rule
    path is treated as empty. Rules without a host, or with a verdict other than allow or block, are ignored.

    ``aliases`` has url and target for each redirect or canonical link (see ``urls.extract_page_aliases``). URLs
    connected transitively by these links, in either direction and whether crawled or not, are one resource. A URL
    with no matching rule is allowed if a rule allows any of its aliases, otherwise blocked if a rule blocks any
    (decided_by ``alias``), and otherwise allowed (``default``). A URL that is null or has no ``://`` has an empty
    host and path, has no aliases, and is allowed.
    """
    url = F.col("url")
    packed = pack(
        pages, host=urls.host(url), path=urls.path(url), node=urls.normalise_url(url)
    )
    with temporary_tables(pages.sparkSession) as materialize:
        edges = materialize(
            aliases.select(
                urls.normalise_url(url).alias("a"),
                urls.normalise_url(F.col("target")).alias("b"),
            )
        )
        nodes = (
            packed.select("node")
            .union(edges.selectExpr("explode(array(a, b))"))
            .dropna()
        )
        rule_matches = materialize(_match_rules(nodes, rules))
        inherited_verdicts = _propagate_verdicts(
            connected_components(edges), rule_matches
        )
        verdict_lookup = Lookup(
            rule_matches.join(inherited_verdicts, "node", "full"), ["node"]
        )
    pages_with_verdicts = verdict_lookup.join_to(packed, "left").withColumns(
        {
            "verdict": F.coalesce("verdict", "inherited", F.lit("allow")),
            "decided_by": F.expr(
                "nvl2(rule, 'rule', nvl2(inherited, 'alias', 'default'))"
            ),
        }
    )
    return unpack(pages_with_verdicts, "host", "path", "rule", "verdict", "decided_by")


def _match_rules(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one (node, rule, verdict) row for each normalised URL that matches a rule.

    A domain may have millions of rules, so a URL is never joined to all of them. Instead, it is joined to the
    domain's distinct prefix lengths, and then to the rules on its own path prefix of each length.
    """
    valid_rules = rules.filter("host != '' AND verdict IN ('allow', 'block')").select(
        urls.host(F.concat(F.lit("://"), "host")).alias("domain"),
        F.nvl("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    rule_lookup = Lookup(valid_rules.distinct(), ["domain", "prefix"])
    prefix_lengths = Lookup(
        rule_lookup.rows.selectExpr(
            "domain", "length(prefix) AS prefix_length"
        ).distinct(),
        ["domain"],
    )

    host, path = (
        F.regexp_extract("node", r"^([^/?]*)([^?]*)", group_index)
        for group_index in (1, 2)
    )
    candidates = (
        prefix_lengths.join_to(
            nodes.select(
                "node",
                path.alias("path"),
                F.explode(_domain_suffixes(host)).alias("domain"),
            )
        )
        .filter("prefix_length <= length(path)")
        .withColumn("prefix", F.left("path", "prefix_length"))
    )
    matches = rule_lookup.join_to(candidates).withColumn(
        "rule", F.concat("domain", "prefix")
    )
    best_match = F.min(F.struct(-F.length("rule"), "verdict", "rule"))
    return (
        matches.groupBy("node")
        .agg(best_match.alias("best"))
        .select("node", "best.rule", "best.verdict")
    )


def _domain_suffixes(host: Column) -> Column:
    """Return the host and its parent domains, up to the DNS limit of 127 labels, which no valid rule exceeds."""
    depths = F.sequence(
        F.lit(1), F.least(F.regexp_count(host, F.lit(r"\.")) + 1, F.lit(127))
    )
    return F.transform(
        depths,
        lambda depth: F.call_function("substring_index", host, F.lit("."), -depth),
    )


def _propagate_verdicts(components: DataFrame, rule_matches: DataFrame) -> DataFrame:
    """Propagate rule verdicts to all nodes in the same component. ``allow`` sorts first, so it takes precedence."""
    component_verdicts = (
        components.join(rule_matches, "node")
        .groupBy("component")
        .agg(F.min("verdict").alias("inherited"))
    )
    return (
        Lookup(component_verdicts, ["component"])
        .join_to(components)
        .select("node", "inherited")
    )
