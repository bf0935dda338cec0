"""Link-graph jobs: graph shape, PageRank and the raw link export.

Every job reads a data folder (``web_links`` or ``link_lines``) and returns a
DataFrame.  PageRank runs rounds until the L1 change drops below ``1e-12``;
jobs that must keep their results write them under the session's work
folder (see :mod:`strata.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import graph
from strata.operators.components import component_traps
from strata.plans.inputs import web_links
from strata.plans.report import one_row, records
from strata.session import materialize, new_run_dir
from strata.sources.link_text import classify_link_lines, ingest_link_lines, link_edges
from strata.sources.tables import read_table
from strata.sources.writers import rank_lines, write_ordered_text

DAMPING = 0.85
TOLERANCE = 1e-12
MAX_ROUNDS = 1000


def link_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page of the link graph: the distinct endpoints of its edges."""
    return graph.link_nodes(web_links(spark, data_dir))


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated edges collapsed, with the number of copies; self-loops kept."""
    return graph.distinct_links(web_links(spark, data_dir))


def node_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree after collapsing repeated edges and the PageRank link
    weight ``0.85 / out_degree`` (0 on dead ends)."""
    return graph.out_degrees(web_links(spark, data_dir), DAMPING)


def dead_end_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that are linked to but link nowhere."""
    return graph.dead_ends(web_links(spark, data_dir))


def pagerank_one_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """One PageRank round from the uniform start, with its L1 change."""
    return graph.pagerank_one_round(web_links(spark, data_dir), DAMPING)


def _run(spark: SparkSession, data_dir: str) -> graph.PageRankRun:
    return graph.pagerank(web_links(spark, data_dir), DAMPING, TOLERANCE, MAX_ROUNDS)


def pagerank_all_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged PageRank of every page; the rank table is written to the
    work folder and returned as read back."""
    run = _run(spark, data_dir)
    path = new_run_dir(spark, "pagerank_ranks")
    run.ranks.write.parquet(path)
    return spark.read.parquet(path)


def pagerank_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 highest-ranked pages, ties by node id.  Writes the full rank
    table and a one-row run report next to it."""
    run = _run(spark, data_dir)
    out = new_run_dir(spark, "pagerank_top100")
    run.ranks.write.parquet(f"{out}/ranks")
    _run_report(spark, run).coalesce(1).write.json(f"{out}/report")
    return graph.top_ranked(spark.read.parquet(f"{out}/ranks"), 100)


def _run_report(spark: SparkSession, run: graph.PageRankRun) -> DataFrame:
    return one_row(spark, [("nodes", "long"), ("distinct_edges", "long"), ("dead_ends", "long"),
                           ("self_loops", "long"), ("rounds", "int"), ("residual", "double")],
                   [run.nodes, run.distinct_edges, run.dead_ends, run.self_loops, run.rounds,
                    float(run.residual)])


def pagerank_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph size, dead ends, self-loops, rounds run and final residual."""
    return _run_report(spark, _run(spark, data_dir))


def pagerank_residual_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The L1 change and the dead-end mass before every round."""
    run = _run(spark, data_dir)
    return records(spark, [("round", "int"), ("residual", "double"), ("dead_end_mass", "double")],
                   [(int(r), float(res), float(d)) for r, res, d in run.history])


def link_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed edges of the raw link export, one per accepted line; malformed
    lines go to a quarantine table next to the edge table."""
    out = new_run_dir(spark, "link_lines_ingest")
    return ingest_link_lines(read_table(spark, data_dir, "link_lines"), out)


def link_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, blank, quarantined and accepted, distinct edges, nodes and
    self-loops of the raw link export."""
    c = materialize(classify_link_lines(read_table(spark, data_dir, "link_lines")))
    counts = c.agg(F.count(F.lit(1)).alias("lines"),
                   F.count_if(F.col("kind") == "blank").alias("blank"),
                   F.count_if(F.col("kind") == "bad").alias("rejected"),
                   F.count_if(F.col("kind") == "edge").alias("edges")).first()
    edges = link_edges(c)
    d = (graph.distinct_links(edges)
         .agg(F.count(F.lit(1)).alias("distinct_edges"),
              F.count_if(F.col("src_id") == F.col("dst_id")).alias("self_loops"))).first()
    nodes = graph.link_nodes(edges).count()
    return one_row(spark, [("lines", "long"), ("blank", "long"), ("rejected", "long"),
                           ("edges", "long"), ("distinct_edges", "long"), ("nodes", "long"),
                           ("self_loops", "long")],
                   [counts["lines"], counts["blank"], counts["rejected"], counts["edges"],
                    d["distinct_edges"], nodes, d["self_loops"]])


def pagerank_link_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw link export (quarantining bad lines), rank the pages and
    write the top 100 as ``id rank`` text lines, 12 significant digits."""
    out = new_run_dir(spark, "pagerank_link_file")
    edges = ingest_link_lines(read_table(spark, data_dir, "link_lines"), out)
    run = graph.pagerank(edges, DAMPING, TOLERANCE, MAX_ROUNDS)
    _run_report(spark, run).coalesce(1).write.json(f"{out}/report")
    top = rank_lines(graph.top_ranked(run.ranks, 100))
    top.write.parquet(f"{out}/top")
    top = spark.read.parquet(f"{out}/top")
    write_ordered_text(top, "pos", f"{out}/top_ranks.txt")
    return top.select("pos", "node_id", "rank", "line")


def pagerank_personalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every page from each site's point of view.  Writes the rank
    table and a report of seeds, missing seeds, rounds and residual per site."""
    seeds = read_table(spark, data_dir, "site_seeds")
    ranks, report = graph.personalized_pagerank(web_links(spark, data_dir), seeds, DAMPING, TOLERANCE, MAX_ROUNDS)
    out = new_run_dir(spark, "pagerank_personalized")
    ranks.write.parquet(f"{out}/ranks")
    records(spark, [("site_id", "long"), ("seeds", "long"), ("missing_seeds", "long"), ("rounds", "int"),
                    ("residual", "double")], report).coalesce(1).write.json(f"{out}/report")
    return spark.read.schema("site_id long, node_id long, rank double").parquet(f"{out}/ranks")


def link_graph_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered link export into the link graph and rank the pages
    again: rank before and after, and new links into each page.  Writes the
    quarantined lines, the merged edges and the new ranks."""
    out = new_run_dir(spark, "link_graph_refresh")
    delivered = ingest_link_lines(read_table(spark, data_dir, "link_lines"), f"{out}/delivery")
    sides = (web_links(spark, data_dir).select("src_id", "dst_id", F.lit(False).alias("new"))
             .unionByName(delivered.select("src_id", "dst_id", F.lit(True).alias("new"))))
    # an edge is new if no old row has it
    sides.groupBy("src_id", "dst_id").agg(F.min("new").alias("new")).write.parquet(f"{out}/edges")
    merged = spark.read.parquet(f"{out}/edges")
    before = graph.pagerank(merged.where("not new"), DAMPING, TOLERANCE, MAX_ROUNDS).ranks
    after = graph.pagerank(merged, DAMPING, TOLERANCE, MAX_ROUNDS).ranks
    added = merged.where("new").groupBy(F.col("dst_id").alias("node_id")).agg(F.count(F.lit(1)).alias("new_in_links"))
    (after.withColumnRenamed("rank", "rank_after").join(before.withColumnRenamed("rank", "rank_before"), "node_id", "left")
          .join(added, "node_id", "left")
          .select("node_id", "rank_before", "rank_after", F.coalesce("new_in_links", F.lit(0)).cast("long").alias("new_in_links"))
          .write.parquet(f"{out}/ranks"))
    return spark.read.parquet(f"{out}/ranks")


def rank_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every page's rank comes from: its ten strongest incoming links and their shares."""
    return graph.rank_sources(web_links(spark, data_dir), _run(spark, data_dir).ranks)


def spider_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of pages that reach each other, the links that leave them and
    the rank they hold.  Writes the table and a report of the traps: their
    number, pages and rank."""
    out = new_run_dir(spark, "spider_traps")
    component_traps(web_links(spark, data_dir), _run(spark, data_dir).ranks).write.parquet(f"{out}/pages")
    pages = spark.read.parquet(f"{out}/pages")
    (pages.where("trap and node_id = group_id")
          .agg(F.count(F.lit(1)).alias("traps"), F.coalesce(F.sum("group_nodes"), F.lit(0)).alias("pages"),
               F.coalesce(F.sum("group_rank"), F.lit(0.0)).alias("rank")).write.json(f"{out}/report"))
    return pages


# Reference SQL (DuckDB, over views named like the input tables) stating what
# the jobs above return; the tests compare each job with its statement.

LINK_NODES_SQL = """
SELECT DISTINCT node_id FROM (SELECT src_id AS node_id FROM web_links
                              UNION ALL SELECT dst_id FROM web_links)"""

DISTINCT_LINKS_SQL = """
SELECT src_id, dst_id, count(*) AS copies FROM web_links GROUP BY src_id, dst_id"""

NODE_OUT_DEGREES_SQL = """
WITH nodes AS (SELECT src_id AS node_id FROM web_links UNION SELECT dst_id FROM web_links),
deg AS (SELECT src_id, count(DISTINCT dst_id) AS d FROM web_links GROUP BY src_id)
SELECT node_id, coalesce(d, 0) AS out_degree,
       CASE WHEN coalesce(d, 0) > 0 THEN 0.85 / d ELSE 0.0 END AS weight
FROM nodes LEFT JOIN deg ON deg.src_id = nodes.node_id"""

DEAD_END_NODES_SQL = """
SELECT DISTINCT dst_id AS node_id FROM web_links
WHERE dst_id NOT IN (SELECT src_id FROM web_links)"""

PAGERANK_ONE_ROUND_SQL = """
WITH e AS (SELECT DISTINCT src_id, dst_id FROM web_links),
nodes AS (SELECT src_id AS id FROM e UNION SELECT dst_id FROM e),
deg AS (SELECT src_id, count(*) AS d FROM e GROUP BY src_id),
n AS (SELECT count(*) AS n FROM nodes),
dead AS (SELECT count(*) AS k FROM nodes WHERE id NOT IN (SELECT src_id FROM deg)),
contrib AS (SELECT e.dst_id AS id, sum(0.85 * (1.0 / n) / d) AS c
            FROM e JOIN deg USING (src_id), n GROUP BY e.dst_id),
x AS (SELECT nodes.id, 0.15 / n + 0.85 * (k * 1.0 / n) / n + coalesce(c, 0) AS x
      FROM nodes CROSS JOIN n CROSS JOIN dead LEFT JOIN contrib USING (id)),
nx AS (SELECT id, x / sum(x) OVER () AS r FROM x)
SELECT id AS node_id, r AS rank, sum(abs(r - 1.0 / n)) OVER () AS residual FROM nx, n"""
