"""Find license notices in texts by their wording.

Texts and templates are cut into overlapping windows of word shingles (runs of ``WIDTH`` words). Windows are retrieved by
MinHash bands, then a template matches if at least ``CONTAINED`` percent of its distinct shingles really occur around the
window.

Notices differ greatly in length, so there are two kinds of window. Templates of at least ``LONG`` shingles are looked up
with windows of ``WINDOW``, every ``STEP`` shingles and at the end of the text, in ``BANDS`` bands of one minhash each: the
template is in the index with all its windows, and wherever an unchanged copy stands, it holds a whole window and meets it
in every band. A window with 80% of a template window's shingles misses all bands with a chance of under 2%; a notice has
several windows. Shorter templates are looked up with windows of one shingle, where every minhash is that shingle and one
band is enough.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 5
CONTAINED = 80
WINDOW = 8
STEP = 4
#: From this length on, a notice holds a whole window at any place in a text.
LONG = WINDOW + STEP - 1
BANDS = 4
#: Templates, and the keys of their windows, travel to every task.
MOST_TEMPLATE_CHARACTERS = 500_000

#: Common notices: the sentence or paragraph by which a text says under which license it is.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "MIT": "Released under the MIT License.",
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}


def with_shingles(df: DataFrame, text: Column) -> DataFrame:
    """df with ``shingles``: the hash of each run of WIDTH words of a text; empty for shorter texts.

    Words are runs of letters and digits, in lower case.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashed = F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), _runs)  # one element: words, hashed once
    return df.withColumn("shingles", F.coalesce(F.get(hashed, F.lit(0)), F.array().cast("array<bigint>")))


def _runs(words: Column) -> Column:
    return F.when(
        F.size(words) >= WIDTH,
        F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words), F.lit(WIDTH)) - WIDTH),
            lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WIDTH))),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def _minhash(shingles: Column, band: int) -> Column:
    return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(band))))


def windows(shingles: str, size: int, step: int, bands: int) -> Column:
    """Windows of size shingles, every step and at the end: an array of the first shingle's position and the key of each band."""

    def window(start: Column) -> Column:
        own = F.slice(shingles, start + 1, F.lit(size))
        if size == 1:
            keys = [F.xxhash64(F.lit(-1), F.get(own, F.lit(0)))]
        else:
            keys = [F.xxhash64(F.lit(band), _minhash(own, band)) for band in range(bands)]
        return F.struct(start.alias("start"), F.array(*keys).alias("keys"))

    last = F.size(shingles) - size
    starts = F.when(last >= 0, F.array_union(F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step)), F.array(last)))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), window)


def license_notices(
    documents: DataFrame, templates: Mapping[str, str] = NOTICES, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """One row for each license that a document carries: its key, ``license``, ``contained`` and ``word``.

    contained is the part of the template's distinct shingles found there (0.8 to 1); word is the position, from 0, of the
    first word of the first window that led to a match. Templates need at least five words. Null and short texts carry
    nothing. Rows that repeat a key are one document. Other columns are not looked at.
    """
    if sum(map(len, templates.values())) > MOST_TEMPLATE_CHARACTERS:
        raise ValueError("too many templates for every task to hold; scan with parts of them")
    spark = documents.sparkSession
    wanted = with_shingles(spark.createDataFrame(list(templates.items()), "license string, notice string"), F.col("notice"))
    wanted = wanted.select("license", F.array_distinct("shingles").alias("wanted"), "shingles").where(F.size("wanted") > 0)
    long = F.size("shingles") >= LONG
    looked_up = F.when(long, windows("shingles", WINDOW, 1, BANDS)).otherwise(windows("shingles", 1, 1, 1))
    # A key says only which template it leads to, so full license texts can be looked up too.
    index = wanted.select("license", F.explode(looked_up).alias("window")).select("license", F.explode("window.keys").alias("band")).distinct()
    wanted = wanted.select("license", "wanted", F.size("shingles").alias("length"))

    source = with_shingles(documents.select(F.col(key).alias("id"), text), F.col(text)).select("id", "shingles")
    known = [row["band"] for row in index.select("band").distinct().collect()]
    cut = F.concat(windows("shingles", WINDOW, STEP, BANDS), windows("shingles", 1, 1, 1))
    # Only windows that retrieve a template leave their document's row.
    retrieved = F.filter(cut, lambda w: F.exists(w["keys"], lambda key: key.isin(known)))
    keyed = source.select("id", "shingles", F.explode(retrieved).alias("window")).select(
        "id", "shingles", "window.start", F.explode("window.keys").alias("band")
    )
    around = F.slice("shingles", F.greatest(F.col("start") - F.col("length"), F.lit(0)) + 1, 2 * F.col("length") + WINDOW)
    found = keyed.join(F.broadcast(index), "band").join(F.broadcast(wanted), "license").select(
        "id", "license", "start", (F.size(F.array_intersect("wanted", around)) / F.size("wanted")).alias("contained")
    )
    return (
        found.where(F.col("contained") * 100 >= CONTAINED)
        .groupBy(F.col("id").alias(key), "license")
        .agg(F.max("contained").alias("contained"), F.min("start").alias("word"))
    )
