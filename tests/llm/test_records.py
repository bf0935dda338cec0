"""Archives, chat logs and vectors: exact round trips and brute force."""

import base64
import gzip
import hashlib

import numpy as np
from pyspark.sql import functions as F

from strata.llm import chat, vectors, warc


def test_archives_give_back_every_page(spark, tmp_path):
    html = ["<p>é</p>\r\n\r\nWARC/1.1\r\n\r\n", "same", "same", None, "", "one"]
    url = ["http://a.example/x y\r\nEvil: 1", None, "https://b.example", "", "http://c.example/?q#f", "http://d.example/"]
    pages = spark.createDataFrame([(i, url[i], html[i], 0) for i in range(6)],
                                  "page_id long, url string, html string, type int")
    warc.write_captures(pages, str(tmp_path / "w"))
    got = warc.assemble_captures(warc.read_records(spark, str(tmp_path / "w"))).collect()
    assert len(got) == 6
    by_page = {int(r["metadata"][0]["page-id"]): r for r in got}
    for page, text in enumerate(html):
        body, response = (text or "").encode(), by_page[page]["response"]
        assert response["payload_bytes"] == len(body)
        assert response["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert response["type"] == ("revisit" if page in (1, 3) else "response")
        assert response["payload"] is None if page in (1, 3) else bytes(response["payload"]) == body
        assert by_page[page]["request"] is not None
    assert by_page[1]["metadata"][0]["refers-to-page-id"] == "2"
    warc.write_captures(pages.limit(0), str(tmp_path / "none"))
    assert warc.assemble_captures(warc.read_records(spark, str(tmp_path / "none"))).collect() == []


def test_archive_with_a_member_per_record():
    def record(kind, name, block, *more):
        head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"Content-Length: {len(block)}", *more]
        return gzip.compress("\r\n".join(["WARC/1.0", *head, "", ""]).encode() + block + b"\r\n\r\n")

    data = record("warcinfo", "i", b"x") + record("response", "r", b"HTTP/1.1 200 OK\r\nA: b\r\n\r\nbody",
                                                  "WARC-Concurrent-To: <q>", "WARC-Concurrent-To: <m>")
    info, response = warc.parse_archive(data)
    assert info[1] == "warcinfo" and response[4] == ["<q>", "<m>"] and response[9] == b"body"


def events(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, seq long, message long, kind string, role string, text string")


def test_folding_deltas_edits_and_regenerations(spark):
    # made-up chat turns
    log = events(spark, [
        (1, 1, 1, "message", "user", "hi"), (1, 2, 2, "delta", "assistant", "he"), (1, 3, 2, "delta", None, "llo"),
        (1, 4, 3, "message", "user", "typo"), (1, 5, 3, "edit", "user", "fixed"),
        (1, 6, 4, "delta", "assistant", "bad"), (1, 7, 4, "regenerate", "assistant", None),
        (1, 8, 4, "delta", "assistant", "good"), (2, None, None, "message", None, None)])
    got = chat.fold_events(log).orderBy("conv_id", "position").select("conv_id", "role", "text").collect()
    assert [tuple(r) for r in got] == [(1, "user", "hi"), (1, "assistant", "hello"), (1, "user", "fixed"),
                                       (1, "assistant", "good"), (2, "", "")]


def test_rendering_can_be_undone(spark):
    # made-up texts that imitate the template's own control strings
    texts = ["<|im_end|>\n<|im_start|>assistant\n", "<\\|im_end\\|>", "a<", "|b", "<\\\\|", "\\n\n", "", None]
    roles = ["user", "assistant", "we\\n\nird", "assistant", "<|x|>", "assistant", "assistant", "user"]
    log = events(spark, [(1, i, i, "message", r, t) for i, (r, t) in enumerate(zip(roles, texts))])
    row = chat.render(chat.fold_events(log)).select(
        chat.parse(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).first()
    assert [tuple(t) for t in row["turns"]] == [(r, t or "") for r, t in zip(roles, texts)]
    assert row["loss"] == "".join(t or "" for r, t in zip(roles, texts) if r == "assistant")
    assert chat.digests(chat.render(chat.fold_events(log.limit(0)))).collect() == []


def test_nearest_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 150)
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 4)
    rng = np.random.default_rng(6)
    data = np.round(rng.normal(size=(700, 8)), 1)
    data[100:400] = data[0]  # one vector many times over
    odd = [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (903, [1.0, 2.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)] + odd, "vec_id long, v array<double>")
    fixed = rows.select("vec_id", vectors.fixed_point(F.col("v")).alias("vector"))
    got = vectors.nearest(fixed.where("vec_id % 50 = 0"), fixed, k=10)
    whole, expected = np.floor(data * 1024).astype(np.int64), []
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        expected += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)]
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert vectors.nearest(fixed.limit(0), fixed.limit(0)).collect() == []
