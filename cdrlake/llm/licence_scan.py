"""Find licence notices and licence texts in documents.

Runs of words, wherever lines break, are compared with licence templates by the
Dice coefficient over their distinct word bigrams.  The coefficient bounds how
many of a template's bigrams can be missing, so a run is only compared where one
of a few rare bigrams stands, and only with the templates that hold it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Licences by SPDX identifier, with the names that notices use.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"],
    "CC0-1.0": ["Creative Commons Zero v1.0 Universal", "CC0 1.0 Universal Public Domain Dedication"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
#: How notices name a licence.
NOTICES = [
    "Licensed under the {}.", "Released under the {}.", "Distributed under the {}.",
    "This work is licensed under the {}.", "This software is released under the {}.",
    "This program is distributed under the terms of the {}.", "SPDX-License-Identifier: {id}",
]
#: Operative passages of licences that are often copied whole.
PASSAGES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
           "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
           "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
           "following conditions:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                  "in compliance with the License. You may obtain a copy of the License at "
                  "http://www.apache.org/licenses/LICENSE-2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met:",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
               "General Public License as published by the Free Software Foundation, either version 3 of the License, "
               "or (at your option) any later version.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
               "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def licence_templates(spark: SparkSession) -> DataFrame:
    """The built-in templates: licence_id and text."""
    rows = [(key, notice.format(name, id=key)) for key, names in NAMES.items() for name in names for notice in NOTICES]
    return spark.createDataFrame([*rows, *PASSAGES.items()], "licence_id string, text string").distinct()


def words_of(text: Column) -> Column:
    """Lower-cased words without punctuation; the ends of the text may add an empty one."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def pairs_of(words: Column) -> Column:
    """Pairs of neighbouring words, in order."""
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), count), F.slice(words, F.lit(2), count), lambda a, b: F.concat_ws(" ", a, b))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``; as the argument of a function, the value is computed once and not at each mention."""
    return F.transform(F.array(value), use)[0]


def scan_licences(documents: DataFrame, templates: DataFrame, least: float = 0.8) -> DataFrame:
    """Licences found in each document, with the best coefficient and the number of places.

    Returns doc_id, licence_id, dice and places, one row for each pair; a
    document without licences has no row.  A place is a run of words, as many as
    a template has, whose coefficient with that template is at least ``least``;
    lines and sentences don't matter.  Of runs that overlap, the best one counts,
    the first licence by name among equals.  Documents with one doc_id count as
    one; a missing text has no places.  ``templates`` is a list kept by hand and small
    enough to send to every task; templates of one word are left out.
    """
    split = lambda text: F.filter(words_of(text), lambda w: w != "")
    known = (templates.select("licence_id", split(F.col("text")).alias("w")).where(F.size("w") > 1)
             .groupBy("w").agg(F.min("licence_id").alias("licence_id")).withColumn("t", F.array_distinct(pairs_of(F.col("w")))))
    # Two sets of a and b bigrams with this coefficient share at least
    # least / (2 - least) of either, so any run that matches a template has one
    # of the template's first bigrams, whichever come first.  Rare ones do.
    common = Window.partitionBy("bigram")
    rare = Window.partitionBy("t").orderBy("uses", F.length("bigram").desc(), "bigram")
    share = least / (2 - least)
    index = (known.select("licence_id", "w", "t", F.explode("t").alias("bigram"))
             .withColumn("uses", F.count(F.lit(1)).over(common)).withColumn("nth", F.row_number().over(rare))
             .where(F.col("nth") <= F.size("t") - F.ceil(F.size("t") * share - 1e-9) + 1)
             .select("licence_id", "t", "bigram", F.size("w").alias("length"),
                     (F.array_position(pairs_of(F.col("w")), F.col("bigram")) - 1).cast("int").alias("offset")))

    # Each first bigram's longer word: words without any of these need no closer look.
    longer = F.array_max(F.transform(F.split("bigram", " "), lambda w: F.struct(F.length(w), w.alias("word"))))["word"]
    bounds = index.agg(F.collect_set(longer).alias("marks"), F.max("length").alias("step"))
    # A block holds every run that starts in its first half.
    blocks = lambda words: F.transform(F.sequence(F.lit(0), F.floor(F.size(words) / F.col("step")).cast("int")),
                                       lambda n: F.slice(words, n * F.col("step") + 1, 2 * F.col("step")))
    # ``bounds`` is one row.
    found = (documents.select("doc_id", "text").join(F.broadcast(bounds), F.arrays_overlap(words_of(F.col("text")), "marks"))
             .select("doc_id", "step", "marks", F.posexplode(_once(split(F.col("text")), blocks)).alias("block", "words"))
             .where(F.arrays_overlap("words", "marks"))
             .select("doc_id", "step", "block", "words", F.posexplode(pairs_of(F.col("words"))).alias("at", "bigram")))
    begin = F.col("at") - F.col("offset")
    run = F.slice("words", F.greatest(begin, F.lit(0)) + 1, F.col("length") + F.least(begin, F.lit(0)))
    dice = _once(F.array_distinct(pairs_of(run)), lambda b: 2 * F.size(F.array_intersect(b, F.col("t"))) / (F.size(b) + F.size("t")))
    runs = (found.join(F.broadcast(index), "bigram").where((begin < F.col("step")) & ((begin >= 0) | (F.col("block") == 0)))
            .select("doc_id", "licence_id", dice.alias("dice"), (F.col("block") * F.col("step") + begin).alias("start"), "length")
            .where(F.col("dice") >= least))
    best = runs.groupBy("doc_id", (F.col("start") + F.col("length")).alias("end")).agg(
        F.min(F.struct((-F.col("dice")).alias("less"), "licence_id", "start")).alias("best")).select("doc_id", "end", "best.*")
    # Runs that overlap, directly or through others, are settled together: the best one first, then those clear of it.
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("start") >= F.max("end").over(earlier), F.lit(True)).cast("int")
    clusters = (best.withColumn("opens", opens).withColumn("cluster", F.sum("opens").over(in_order)).groupBy("doc_id", "cluster")
                .agg(F.sort_array(F.collect_list(F.struct("less", "licence_id", "start", "end"))).alias("runs")))
    clear = F.aggregate("runs", F.slice("runs", 1, 0), lambda kept, r: F.when(
        F.exists(kept, lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])), kept).otherwise(F.concat(kept, F.array(r))))
    return (clusters.select("doc_id", F.explode(clear).alias("r")).groupBy("doc_id", F.col("r.licence_id").alias("licence_id"))
            .agg(F.max(-F.col("r.less")).alias("dice"), F.count(F.lit(1)).alias("places")))
