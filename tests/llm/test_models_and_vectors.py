"""Vector searches, packing and the trained models on small made-up tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riftstats.llm import binary_codes, block_search, jobs, licences, line_quality, mixing, near_duplicates, packing, passages


@pytest.fixture(scope="module")
def vectors(spark):
    chance = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(chance.standard_normal((600, 16)))]
    rows += [(i, rows[i % 7][1]) for i in range(600, 640)]  # repeated vectors give ties
    odd = [(900, None), (901, [None] * 16), (902, [math.nan] * 16), (903, [math.inf] * 16), (904, [0.0] * 16), (905, [1.0])]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), dict(rows)


def brute(table, queries, k):
    ids, values = np.array(list(table)), np.array(list(table.values()))
    for q in queries:
        scores = values @ np.array(table[q])
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        yield from ((q, rank, int(ids[i]), scores[i]) for rank, i in enumerate(order, 1))


def test_nearest_vectors_are_found(vectors):
    df, table = vectors
    got = binary_codes.nearest(binary_codes.encode_vectors(df), df.where("vec_id % 20 = 0"), k=10).collect()
    want = {(q, i) for q, _, i, _ in brute(table, range(0, 640, 20), 10)}
    assert len({(r.query_id, r.id) for r in got} & want) >= 0.9 * len(want) == 0.9 * len(got)
    assert all(abs(r.score - np.dot(table[r.query_id], table[r.id])) < 1e-9 for r in got)


def test_top_k_is_exact(vectors, monkeypatch):
    monkeypatch.setattr(block_search, "BLOCK_ROWS", 16)
    df, table = vectors
    terms = df.select("vec_id", block_search.whole_numbers(F.col("embedding")).alias("terms"))
    got = sorted(tuple(r) for r in block_search.top_k(terms, terms.where("vec_id % 50 = 0"), k=5).collect())
    whole = {k: np.floor(256 * np.array(v)) for k, v in table.items()} | {904: np.zeros(16)}
    assert got == [(q, r, i, int(s)) for q, r, i, s in sorted(brute(whole, range(0, 640, 50), 5))]


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "copy" if i % 3 == 0 else "w " * (i % 97)) for i in range(3000)] + [(None, None), (5, "again")]
    packed = packing.pack_shards(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert len(packed) == len(rows)
    groups = packed.groupby("shard")
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in groups)
    assert groups["size"].sum().max() < 1.05 * groups["size"].sum().min()
    others = packed[packed["size"] > 5].groupby("text_crc32")["shard"].nunique()
    assert others.max() == 1


def test_held_out_quality(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = jobs.document_quality(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.97
    assert scored[scored["quality"] == 1]["predicted"].mean() > 0.99


def test_rates_reach_the_targets(spark):
    rows = [(i, f"word{i % 5} and more text", "large" if i % 10 else "small") for i in range(2000)] + [(-1, None, None)]
    mixed = mixing.mix_domains(spark.createDataFrame(rows, "doc_id long, text string, source string"), {"large": 0.6, "small": 0.4}).toPandas()
    total = (mixed["tokens"] * mixed["rate"]).groupby(mixed["likely_domain"]).sum()
    assert mixed["rate"].min() >= 0 and abs(mixed["copies"].sum() / mixed["rate"].sum() - 1) < 0.05
    assert total["small"] / total.sum() > 0.3


@pytest.mark.parametrize("tells", [True, False])
def test_a_domain_without_weight_is_left_out(spark, tells):
    # Made-up texts that do or do not tell the domain.
    domains = ["a"] * 7 + ["b"] * 8 + ["c"] * 5
    rows = [(i, f"{domains[i % 20] * 3 if tells else 'some'} words of text", domains[i % 20]) for i in range(2000)]
    mixed = mixing.mix_domains(spark.createDataFrame(rows, "doc_id long, text string, source string"), {"b": 0.5, "c": 0.5}).toPandas()
    total = (mixed["tokens"] * mixed["rate"]).groupby(mixed["likely_domain"]).sum() / mixed["tokens"].sum()
    assert total["a"] == 0 and abs(total.sum() - 1) < 0.01
    assert abs(total["b"] - 0.5) < 0.06 and abs(total["c"] - 0.5) < 0.06


def test_licence_notices_are_named(spark):
    # Made-up texts around usual notices.
    texts = {1: "Some words.\nReleased under the MIT License.", 2: "Licensed under CC BY-NC 4.0.\nmore", 3: "The licence of the driver was under the seat.", 4: None,
             5: "We work under the general terms of this public work."}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: [(x.family, x.paragraph) for x in r.licences] for r in licences.scan_licences(df, licences.train_licences(df)).collect()}
    assert found == {1: [("mit", 1)], 2: [("cc-by-nc", 0)], 3: [], 4: [], 5: []}


def test_wrapped_notices_are_named(spark):
    # Made-up files that begin with usual notices, wrapped and in comments.
    texts = {1: "# Copyright (c) the authors\n#\n# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are met:\n",
             2: "/*\n * This program is free software: you can redistribute\n * it and/or modify it under the terms of the GNU\n * General Public License as published\n */",
             3: "x = 1\n\n// Permission is hereby granted, free of charge,\n// to any person obtaining a copy\n// of this software and associated files",
             4: "Released under the MIT License\nLicensed under CC BY 4.0\n" + "many other words " * 99,
             5: "Redistribution and use in source and binary forms, with or without\n\nmodification, are permitted provided that the following conditions are met"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: [(x.family, x.paragraph) for x in r.licences] for r in licences.scan_licences(df, licences.train_licences(df)).collect()}
    assert found == {1: [("bsd", 2)], 2: [("gpl", 1)], 3: [("mit", 2)], 4: [("mit", 0), ("cc-by", 1)], 5: []}


def test_licences_are_told_apart(spark):
    # Made-up notices: close relatives, unknown licences in the usual words, and negations.
    texts = {"Licensed under the GNU Affero General Public License, version 3": ["agpl"], "This work is licensed under the GNU General Public License, version 3": ["gpl"],
             "Licensed under the Eclipse Public License 2.0": ["epl"], "This Source Code Form is subject to the terms of the Eclipse Public License, v. 2.0": ["epl"],
             "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License": ["cc-by-nd"],
             "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": ["cc-by-nc-sa"],
             "This software is not licensed under the GNU General Public License, version 3": [], "It is no longer licensed under the GNU General Public License, version 2": [],
             "Licensed under the Artistic Public License, version 2": [], "Released under the Zlib License": [], "Licensed under the Foo License, Version 2.0": []}
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {list(texts)[r.doc_id]: [x.family for x in r.licences] for r in licences.scan_licences(df, licences.train_licences(df)).collect()}
    assert found == texts


def test_quality_learns_from_lines_far_down(spark):
    # Made-up texts: bad ones begin with forty good lines.
    chance = np.random.default_rng(4)
    nouns = ["rain", "town", "river", "street", "garden", "window", "letter", "summer", "teacher", "market", "bridge", "kitchen"]

    def line(junk):
        a, b, c = chance.choice(nouns, 3)
        return f"### $$$ {a.upper()}!!! >>> {chance.integers(99)}% @@ ###" if junk else f"The {a} was near the {b} and they walked to the {c} at night."

    rows = [(i, "\n".join([line(False) for _ in range(40)] + [line(i % 2 == 1) for _ in range(40)])) for i in range(200)]
    rows += [(1000, "\n".join(line(False) for _ in range(9))), (1001, "\n".join(line(True) for _ in range(9)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int")
    score = {r.doc_id: r.score for r in line_quality.score_quality(docs, line_quality.fit_line_quality(docs, labels)).collect()}
    assert min(score[1000], score[0]) > 0.7 and max(score[1], score[1001]) < 0.3


def test_extreme_vectors_have_neighbours(spark):
    chance = np.random.default_rng(2)
    rows = [(i, (v * 10.0 ** chance.integers(-3, 39)).tolist()) for i, v in enumerate(chance.standard_normal((300, 16)))]
    df, table = spark.createDataFrame(rows, "vec_id long, embedding array<double>"), dict(rows)
    got = {(r.query_id, r.id) for r in binary_codes.nearest(binary_codes.encode_vectors(df), df.where("vec_id % 20 = 0"), k=5).collect()}
    want = {(q, i) for q, _, i, _ in brute(table, range(0, 300, 20), 5)}
    assert len(got & want) >= 0.9 * len(want)


def test_a_group_that_fits_stays_in_one_shard(spark):
    # A tenth of all rows are copies of one text; a shard holds an eighth.
    packed = packing.pack_shards(spark.createDataFrame([(i, "copy" if i % 10 == 0 else f"{i:04}") for i in range(4000)], "doc_id long, text string")).toPandas()
    assert packed.groupby("text_crc32")["shard"].nunique().max() == 1
    assert packed.groupby("shard")["size"].sum().max() < 1.05 * packed.groupby("shard")["size"].sum().min()


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    model = line_quality.fit_line_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    results = [line_quality.score_quality(docs, model), packing.pack_shards(docs), mixing.mix_domains(docs), passages.remove_repeats(docs),
               near_duplicates.near_duplicates(docs), licences.scan_licences(docs, licences.train_licences(docs)),
               binary_codes.nearest(binary_codes.encode_vectors(vectors), vectors), block_search.top_k(vectors, vectors, 5, vector="embedding")]
    assert [r.count() for r in results] == [0] * len(results)
