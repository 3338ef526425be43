"""URL filtering with allow/block rules that also apply to a page's aliases.

Each rule matches a host, its subdomains and a path prefix. Redirects and canonical links group URLs
that serve the same page into connected components. If any URL in a component is blocked, the block
propagates to every member without a matching rule. An explicitly allowed URL stays allowed, but
allow verdicts do not propagate.

Rules and links are DataFrames that may be as large as the pages, so all matching uses Spark joins.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postalmill.llm.components import label_components
from postalmill.operators.joins import salted_join
from postalmill.sources.batches import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_LINK_OR_META_PATTERN = r"(?i)<(?:link|meta)\s[^<>]*>"
_REFRESH_TARGET_PATTERN = r"""(?i)^[\d.\s]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""
# Matches credentials, a trailing root dot and a default or empty port.
_HOST_STRIP_PATTERN = r"(?s)^.*@|\.?(?::(?:80|443)?)?\z"
# Percent-encodings of unreserved characters (letters, digits and -._~), which are safe to decode.
_UNRESERVED_HEX_PATTERN = "2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text from the first `://` up to `/`, `?` or `#`, else empty."""
    return _lower_ascii(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path up to `?` or `#`. Empty if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def extract_page_links(
    pages: DataFrame, *, url: str = "url", html: str = "html"
) -> DataFrame:
    """Extract canonical links and meta refresh redirects as (`url`, `target`) pairs.

    Tags inside comments and scripts are ignored. Targets are resolved to absolute URLs and
    normalized. Use `union` to add redirects logged by a crawler.
    """
    candidates = pages.where(F.col(html).rlike("(?i)canonical|refresh"))
    tags = F.regexp_extract_all(
        F.regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, ""),
        F.lit(_LINK_OR_META_PATTERN),
        0,
    )
    tags_df = candidates.select(F.col(url).alias("url"), F.explode(tags).alias("tag"))
    is_canonical = _extract_attribute("rel").rlike(r"(?i)(^|\s)canonical(\s|$)")
    is_refresh = F.lower(_extract_attribute("http-equiv")) == "refresh"
    raw_target = F.when(is_canonical, _extract_attribute("href")).when(
        is_refresh,
        F.regexp_extract(_extract_attribute("content"), _REFRESH_TARGET_PATTERN, 1),
    )
    raw_target = F.trim(F.replace(raw_target, F.lit("&amp;"), F.lit("&")))
    raw_links = tags_df.select("url", raw_target.alias("written")).where(
        F.col("written") != ""
    )
    links = raw_links.select(
        "url", _resolve_url(F.col("url"), F.col("written")).alias("target")
    )
    return links.withColumn("target", _normalize_url(F.col("target")))


def build_normalization_links(df: DataFrame, *, url: str = "url") -> DataFrame:
    """Return (`url`, `target`) pairs linking each non-normalized URL to its normalized form.

    Credentials, default ports, a trailing dot on the host, dot segments and percent-encoded letters
    resolve to the same page but can stop a rule from matching. Null and hostless URLs are skipped.
    """
    source, target = F.col("url"), F.col("target")
    is_candidate = url_host(source).rlike(r"[@:]|\.\z") | url_path(source).rlike(
        r"%|/\."
    )
    candidates = df.select(F.col(url).alias("url")).where(is_candidate)
    links = candidates.withColumn("target", _normalize_url(source))
    return links.where(_url_to_node(source) != _url_to_node(target))


def apply_url_rules(
    df: DataFrame, rules: DataFrame, links: DataFrame, *, url: str = "url"
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `blocked_alias` to every row.

    `rules` has `host`, `path` and `verdict`; rules containing a null are ignored. The longest
    matching rule takes precedence, with ties resolved in favor of allow. `links` has `url` and
    `target`, which need not appear in `df`. URL comparison ignores the scheme and fragment.
    `blocked_alias` is the URL from which a row without a matching rule inherits a block. Null and
    hostless URLs have no rule or alias, so they are allowed. Duplicate rows are preserved.
    """
    rules = rules.select(_lower_ascii(F.col("host")).alias("host"), "path", "verdict")
    rules = materialize(rules.dropna().where(F.col("host") != "").distinct()).read()
    new_cols = ("host", "path", "rule", "verdict", "blocked_alias")
    parsed = _with_url_parts(
        df.drop(*(set(new_cols) - {url})), url, F.struct("*").alias("row")
    )
    joined = salted_join(
        _with_matching_rule(parsed, rules),
        _find_blocked_aliases(links, rules),
        ["node"],
        keys_like=parsed,
    )
    alias = F.when(F.col("rule").isNull(), F.col("blocked_alias"))
    verdict = F.coalesce("verdict", F.when(alias.isNull(), ALLOW).otherwise(BLOCK))
    return joined.select(
        "row.*", *new_cols[:3], verdict.alias("verdict"), alias.alias(new_cols[-1])
    )


def _find_blocked_aliases(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Map each `node` to its component's smallest blocked node (`blocked_alias`), if it has one."""
    materialized = materialize(links.select("url", "target"))
    links = materialized.read()
    if not materialized.n_rows:
        return links.toDF("node", "blocked_alias")
    edges = links.select(
        _url_to_node(F.col("url")).alias("a"), _url_to_node(F.col("target")).alias("b")
    )
    components = label_components(edges)
    endpoints = _with_url_parts(
        links.select(F.explode(F.array("url", "target")).alias("url")), "url"
    )
    verdicts = _with_matching_rule(materialize(endpoints.distinct()).read(), rules)
    blocked_nodes = verdicts.where(F.col("verdict") == BLOCK)
    blocked_components = components.join(blocked_nodes, "node", "semi").groupBy(
        "component"
    )
    blocked_components = materialize(
        blocked_components.agg(F.min("node").alias("blocked_alias"))
    ).read()
    return salted_join(components, blocked_components, ["component"], "inner").drop(
        "component"
    )


def _with_matching_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching `rule` and its `verdict` to rows with a `host` and a `path`.

    Each distinct (host, path) is checked once per domain suffix and per path length in that
    domain's rules. This avoids a Cartesian product for hosts with many pages and many rules.
    """
    max_depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    domains = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    domain = F.explode(F.array_distinct(domains))
    host_paths = df.select("host", "path")
    prefix_lengths = rules.select(
        F.col("host").alias("domain"), F.length("path").alias("length")
    )
    candidates = salted_join(
        host_paths.distinct().withColumn("domain", domain),
        prefix_lengths.distinct(),
        ["domain"],
        "inner",
        keys_like=host_paths.withColumn("domain", domain),
    ).withColumn("prefix", F.left("path", "length"))
    matches = salted_join(
        candidates,
        rules.toDF("domain", "prefix", "verdict"),
        ["domain", "prefix"],
        "inner",
    )
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_matches = matches.groupBy("host", "path").agg(F.max(priority).alias("best"))
    best_rules = best_matches.select("host", "path", "best.rule", "best.verdict")
    return salted_join(df, best_rules, ["host", "path"])


def _with_url_parts(df: DataFrame, url: str, *extra_cols: Column) -> DataFrame:
    extractors = {"host": url_host, "path": url_path, "node": _url_to_node}
    return df.select(
        *extra_cols, *(fn(F.col(url)).alias(name) for name, fn in extractors.items())
    )


def _url_to_node(url: Column) -> Column:
    """Return the URL's node ID in the alias graph, or null if it has no host."""
    path = F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/"))
    return F.concat(F.nullif(url_host(url), F.lit("")), path, _extract_url_part(url, 3))


def _normalize_url(url: Column) -> Column:
    """Normalize a URL (RFC 3986, section 6.2). Hostless URLs are returned unchanged."""
    host = F.regexp_replace(url_host(url), _HOST_STRIP_PATTERN, "")
    escaped_path = F.regexp_replace(
        url_path(url), f"(?i)%(?!{_UNRESERVED_HEX_PATTERN})", "%25"
    )
    path = _remove_dot_segments(
        F.url_decode(F.replace(escaped_path, F.lit("+"), F.lit("%2B")))
    )
    normalized = F.concat(
        F.substring_index(url, "://", 1),
        F.lit("://"),
        host,
        path,
        _extract_url_part(url, 3),
    )
    return F.when(host == "", url).otherwise(normalized)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        appended = F.when(segment == ".", acc).otherwise(F.array_append(acc, segment))
        return F.when(segment == "..", parent).otherwise(appended)

    segments = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )


def _resolve_url(base: Column, target: Column) -> Column:
    """Resolve `target` against `base` to an absolute URL."""
    scheme = F.concat(F.substring_index(base, "://", 1), F.lit(":"))
    origin = F.concat(scheme, F.lit("//"), url_host(base))
    base_dir = F.when(target.startswith("/"), "").otherwise(
        F.concat(F.regexp_extract(url_path(base), "(?s)^(.*)/", 1), F.lit("/"))
    )
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(target.startswith("#"), base)
        .when(target.startswith("?"), F.concat(origin, url_path(base), target))
        .otherwise(F.concat(origin, base_dir, target))
    )


def _extract_attribute(name: str) -> Column:
    pattern = rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""
    return F.regexp_replace(F.regexp_extract("tag", pattern, 1), r"""^["']|["']$""", "")


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
