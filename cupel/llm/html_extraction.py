"""Extract the main text of web pages using per-host consensus.

A single page can be misleading, for example if its comments are longer than its article. The site's
template is more reliable. Each page votes for the DOM path of its best container, the votes are
aggregated per host, and each page is then parsed again to extract the text at the top-voted paths.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.arrays import apply_to_texts
from cupel.llm.frames import find_frequency_cutoff, sanitize_text
from cupel.llm.page_layout import parse_page
from cupel.llm.urls import url_host
from cupel.operators.groups import top_n_per_group
from cupel.workspace import materialize, staged

_VOTE_ARROW_TYPE = pa.struct({"path_id": pa.int64(), "path": pa.string()})


@dataclass(frozen=True)
class ConsensusConfig:
    """Settings for selecting up to ``max_paths`` content paths per host.

    A path needs at least ``min_votes`` votes, from at least ``min_share`` of the host's pages. The
    selected paths of the largest hosts, at most ``broadcast_hosts`` hosts, are broadcast as hashes.
    Only pages from the remaining hosts are shuffled, and those hosts are too small to cause skew.
    """

    max_paths: int = 3
    min_votes: int = 2
    min_share: float = 0.2
    broadcast_hosts: int = 200_000


def _compute_path_votes(pages: pa.Array) -> pa.Array:
    containers = (parse_page(html).best_container() for html in pages.to_pylist())
    return pa.array(
        [(c.path, c.describe()) if c else (None, None) for c in containers],
        _VOTE_ARROW_TYPE,
    )


def main_text(html: str, paths: list[int]) -> str:
    """Extract the first article found at ``paths``, falling back to the page's best container."""
    page = parse_page(html)
    blocks = next(filter(None, map(page.article_at, paths)), [])
    if not blocks and (fallback := page.best_container()):
        blocks = page.content(fallback)
    return "\n\n".join(" ".join(block.text.split()) for block in blocks)


def select_host_paths(
    pages: DataFrame, config: ConsensusConfig = ConsensusConfig()
) -> DataFrame:
    """Return each ``host`` with its page count (``pages``) and selected paths (``winners``).

    Selected paths have ``path``, ``path_id`` and ``votes``, and are sorted by descending votes,
    then by path. No paths are selected for pages without a host.
    """
    vote = apply_to_texts(
        _compute_path_votes, "html", "struct<path_id: long, path: string>"
    )
    votes = pages.select(url_host("url").alias("host"), vote.alias("vote")).select(
        "host", "vote.*"
    )
    with staged(
        votes.groupBy(*votes.columns).agg(F.count("*").alias("votes"))
    ) as vote_counts:
        valid = vote_counts.filter(F.col("path").isNotNull() & (F.col("host") != ""))
        top_paths = top_n_per_group(
            valid, ["host"], [F.desc("votes"), "path"], config.max_paths
        )
        ranked = F.sort_array(
            F.collect_list(F.struct("position", "path", "path_id", "votes"))
        )
        vote_threshold = F.greatest(
            F.lit(config.min_votes), config.min_share * F.col("pages")
        )
        selected_paths = F.filter(
            "leading", lambda path: path["votes"] >= vote_threshold
        )
        return materialize(
            vote_counts.groupBy("host")
            .agg(F.sum("votes").alias("pages"))
            .join(
                top_paths.groupBy("host").agg(ranked.alias("leading")), "host", "left"
            )
            .select(
                "host", "pages", F.coalesce(selected_paths, F.array()).alias("winners")
            )
        )


def extract_main_text(
    pages: DataFrame, config: ConsensusConfig = ConsensusConfig()
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and ``n_chars`` (in code points).

    The text is the article without menus, headers, footers, sidebars, notices, ads, forms, scripts,
    styles and comments. Character references are decoded, whitespace within a block is collapsed,
    and blocks are separated by a blank line. The text is empty for null HTML and for pages without
    an article. A page with no host, or matching none of its host's selected paths, falls back to
    its own best container. Every row counts as a vote, including duplicates.
    """
    hosts = select_host_paths(pages, config)
    cutoff = find_frequency_cutoff(hosts, "pages", config.broadcast_hosts)
    lookup_cols = F.xxhash64("host").alias("site"), F.col("winners.path_id").alias(
        "paths"
    )
    is_large = F.col("pages") > cutoff
    large_hosts = hosts.filter(is_large).select(*lookup_cols)
    small_hosts = hosts.filter(~is_large).select(*lookup_cols)
    keyed_pages = pages.select(
        "page_id", "url", "html", F.xxhash64(url_host("url")).alias("site")
    )
    pages_with_paths = keyed_pages.join(F.broadcast(large_hosts), "site")
    if cutoff:
        small_host_pages = keyed_pages.join(F.broadcast(large_hosts), "site", "anti")
        pages_with_paths = pages_with_paths.union(
            small_host_pages.join(small_hosts, "site")
        )

    @F.arrow_udf("string")
    def extract(html: pa.Array, paths: pa.Array) -> pa.Array:
        texts = map(main_text, (page.as_py() for page in html), paths.to_pylist())
        return pa.array(texts, pa.string(), size=len(html))

    extracted = pages_with_paths.select(
        "page_id", "url", extract(sanitize_text("html"), "paths").alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
