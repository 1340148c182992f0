"""Shards, packed sequences, archives and the pipeline: exact round trips. Texts are made up."""

import base64
import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidewell.llm import jobs
from tidewell.llm.archive import read_index, read_records, write_archive
from tidewell.llm.packing import pack_documents
from tidewell.llm.sharding import byte_balanced_shards
from tidewell.session import stored


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(1, 50), "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "k long, n long, shard string")
    found = byte_balanced_shards(docs, F.col("n"), ["k"], 7).orderBy("k").collect()
    assert [r.k for r in found] == list(range(3000))
    shards = [r.shard for r in found]
    assert shards == sorted(shards) and set(shards) == set(range(7))
    sizes = defaultdict(int)
    for i, r in enumerate(found):
        assert r.slot == i - shards.index(r.shard)
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) <= 100
    assert byte_balanced_shards(docs.where("false"), F.col("n"), ["k"], 7).count() == 0


def test_every_odd_document_has_a_place(spark, odd):
    rows = jobs.shards(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)


def test_packed_tokens_are_those_of_the_text(spark, sf001):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    odd = [(-1, None), (-2, ""), (-3, "  a\n\n b\t<|endoftext|> 'll 12345 é漢字 　x"), (-4, "word " * 5000),
           (-5, f"a{' ' * 1_000_000}b"), (-6, "\n" * 60_000)]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(300).union(
        spark.createDataFrame(odd, "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs.withColumn("start", F.lit("clash")), f"{folder}/byte_bpe_50k.json", f"{folder}/byte_bpe_50k.tiktoken").collect():
        ids = np.frombuffer(r.ids, "<u4")
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(ids)))
    assert pieces.keys() == texts.keys()
    for key, text in texts.items():
        parts = sorted(pieces[key], key=lambda p: p[0])
        ids = np.concatenate([p[1] for p in parts])
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert [p[0] for p in parts] == np.cumsum([0, *(len(p[1]) for p in parts)])[:-1].tolist()
        assert all(p[2] == len(ids) for p in parts)
    short = 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
        short += end < 1024
    assert short <= docs.rdd.getNumPartitions()


def test_archive_round_trip(spark, odd, scratch):
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    write_archive(pages.withColumn("digest", F.lit(1)), f"{scratch}/archive")
    rows = {r.page_id: (r.url, (r.html or "").encode()) for r in pages.collect()}
    newest = {}
    for key, (_, payload) in rows.items():
        newest[payload] = max(key, newest.get(payload, key))
    index = {r.key: r for r in read_index(spark, f"{scratch}/archive").collect()}
    records = {r.key: bytes(r.record) for r in read_records(spark, f"{scratch}/archive").collect()}
    assert index.keys() == records.keys() == rows.keys()
    for key, (url, payload) in rows.items():
        r, own = index[key], newest[payload] == key
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if own else ("revisit", str(newest[payload])))
        assert r.url == url
        head, _, body = records[key].partition(b"\r\n\r\n")
        assert body == (payload if own else b"") + b"\r\n\r\n"
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(body) - 4


def test_archive_index_notices_a_wrong_length(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a.example/", "some page")], "page_id long, url string, html string")
    write_archive(pages, f"{scratch}/archive")
    headers = [r.header.decode() for r in spark.read.parquet(f"{scratch}/archive/records").select("header").collect()]
    assert all("\r\nWARC-Date: 1970-01-01T00:00:00Z\r\n" in h for h in headers)
    assert all(("\r\nContent-Type: text/html\r\n" in h) == ("WARC-Type: response" in h) for h in headers)
    wrong = F.regexp_replace(F.col("header").cast("string"), "Content-Length: 9", "Content-Length: 8").cast("binary")
    spark.read.parquet(f"{scratch}/archive/records").withColumn("header", wrong).write.parquet(f"{scratch}/wrong/records")
    spark.read.parquet(f"{scratch}/archive/payloads").write.parquet(f"{scratch}/wrong/payloads")
    assert [r.payload_bytes for r in read_index(spark, f"{scratch}/archive").collect()] == [9]
    with pytest.raises(Exception, match="damaged record <urn:page:1>"):
        read_index(spark, f"{scratch}/wrong").collect()


def test_every_text_of_a_repeated_id_keeps_a_document(spark):
    a, b = (" ".join(f"{name}{i}" for i in range(40)) for name in ("left", "right"))
    docs = spark.createDataFrame([(3, a), (9, a), (9, b), (12, b), (12, b), (None, a)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, a), (3, a), (9, b)]


def test_pipeline_keeps_whole_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stored(stage(spark, kept, odd))
        assert kept.schema == docs.schema, name
        assert kept.exceptAll(before).count() == 0 < kept.count(), name
    packed = corpus_pipeline.run(spark, odd)
    assert packed.select("doc_id").distinct().count() == kept.count()
