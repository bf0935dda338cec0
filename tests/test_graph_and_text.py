"""PageRank against a dense power iteration, and the raw text parsers on
hand-made lines with the usual defects."""

import numpy as np
import pytest
from strata.sources.grouped_text import (
    count_mismatches, graded_ratings, read_graded_lines, read_request_lines, request_pairs,
)


def dense_pagerank(edges, d=0.85, tol=1e-12, max_iter=1000):
    nodes = sorted({x for e in edges for x in e})
    idx = {v: k for k, v in enumerate(nodes)}
    n = len(nodes)
    E = sorted(set(edges))
    out = np.zeros(n)
    for s, _ in E:
        out[idx[s]] += 1
    r = np.full(n, 1.0 / n)
    hist = []
    for it in range(1, max_iter + 1):
        D = r[out == 0].sum()
        x = np.full(n, (1 - d) / n + d * D / n)
        for s, t in E:
            x[idx[t]] += d * r[idx[s]] / out[idx[s]]
        nxt = x / x.sum()
        res = np.abs(nxt - r).sum()
        hist.append((it, res, D))
        r = nxt
        if res < tol:
            break
    return dict(zip(nodes, r)), hist


# duplicates, a self-loop, dead ends and negative ids
EDGES = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (4, 1), (-5, 2), (2, 6), (6, 7), (1, -5)]


# a grouped file with defects, made up for the test
GRADED = [(1, "500 70"), (2, "  7|2\r"), (3, "500   80 "), (4, "501\t90\r"), (5, "502 NA"),
          (6, ""), (7, "8|5"), (8, "500 10"), (9, "7|1"), (10, "500 100")]


def test_grouped_graded_lines(spark):
    g = read_graded_lines(spark.createDataFrame(GRADED, "line_no long, line string"))
    got = [(r["seq"], r["line_no"], r["user_id"], r["item_id"], r["score"])
           for r in graded_ratings(g).orderBy("seq").collect()]
    assert got == [(0, 3, 7, 500, 80.0), (1, 4, 7, 501, 90.0), (2, 8, 8, 500, 10.0),
                   (3, 10, 7, 500, 100.0)]
    mism = {(r["group_seq"], r["declared_count"], r["actual_count"])
            for r in count_mismatches(g, "train").collect()}
    assert mism == {(1, 5, 1), (-1, None, 1)}


def test_grouped_request_lines(spark):
    # request lines with defects, made up for the test
    lines = [(1, "9|2"), (2, "11"), (3, "12\r"), (4, "13 "), (5, "x"), (6, "4|0"), (7, "5|1")]
    g = read_request_lines(spark.createDataFrame(lines, "line_no long, line string"))
    got = [(r["seq"], r["group_seq"], r["user_id"], r["item_id"], r["declared_count"])
           for r in request_pairs(g).orderBy("seq").collect()]
    assert got == [(0, 0, 9, 11, 2), (1, 0, 9, 12, 2), (2, 0, 9, 13, 2)]


def _single_part(root, job, name):
    import glob
    files = glob.glob(f"{root}/{job}/*/{name}/part-*")
    assert len(files) == 1
    return open(files[0], newline="").read()


def test_text_file_lines_keep_file_order(spark, tmp_path):
    from strata.sources.text_files import read_lines
    # a grouped file with CRLF endings and blank lines, made up for the test
    body = "".join(f"{u}|3\r\n{u * 10} 70\r\n\r\n{u * 10 + 1} 80\n{u * 10 + 2} NA\n" for u in range(1, 2001))
    f = tmp_path / "train.txt"
    f.write_bytes(body.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        lines = read_lines(spark, str(f)).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = body.split("\n")[:-1]
    assert [r["line"] for r in lines] == want
    assert [r["line_no"] for r in lines] == list(range(len(want)))
    g = read_graded_lines(read_lines(spark, str(f)))
    assert graded_ratings(g).count() == 4000
