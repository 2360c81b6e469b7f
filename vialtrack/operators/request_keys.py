"""Keys of request lines: which are known, and what unknown ones most likely mean.

Serum, plasma and cohort lines name patients, delete lines specimens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vialtrack.functions import rtrim_spaces
from vialtrack.sinks import staged

#: What the key of each kind of line names.
KEY_TYPES = {"serum": "patient", "plasma": "patient", "cohort": "patient", "delete": "specimen"}
EDITS = 2
#: Longer keys are looked up by thirds, as the ways to shorten them grow with the square of their length.
LONG = 40


def typed_keys(request_line: DataFrame) -> DataFrame:
    """``batch_id``, ``kind``, ``key_type`` and ``key`` of every line of a known kind."""
    types = F.create_map(*(F.lit(x) for pair in KEY_TYPES.items() for x in pair))
    rows = request_line.where(F.col("kind").isin(*KEY_TYPES))
    return rows.select("batch_id", "kind", types[F.col("kind")].alias("key_type"), rtrim_spaces(F.col("key_text")).alias("key"))


def known_keys(patient: DataFrame, specimen: DataFrame) -> dict[str, DataFrame]:
    """For each type of key, all known ones as column ``known``."""
    return {"patient": patient.select(F.col("pnumber").alias("known")), "specimen": specimen.select(F.col("inventory_id").alias("known"))}


def unknown_keys(keys: DataFrame, known: dict[str, DataFrame]) -> DataFrame:
    """The rows of ``keys`` (``key_type``, ``key``) whose key is not empty and equals no known one."""
    out = None
    for key_type, table in known.items():
        some = keys.where((F.col("key_type") == key_type) & (F.col("key") != ""))
        some = some.join(table, F.col("key") == F.col("known"), "left_anti")
        out = some if out is None else out.unionByName(some)
    return out


def receipts(files: DataFrame, request_line: DataFrame, patient: DataFrame, specimen: DataFrame) -> DataFrame:
    """What each of ``files`` (``batch_id``, ``kind``) holds, and how many of its keys are unknown.

    Lines are counted per key first, so a file of any length is spread over
    many tasks.  A file without lines has zeros.
    """
    keys = typed_keys(request_line).groupBy("batch_id", "kind", "key_type", "key").agg(F.count(F.lit(1)).alias("lines"))
    unknown = unknown_keys(keys, known_keys(patient, specimen)).groupBy("batch_id", "kind").agg(F.count(F.lit(1)).alias("unknown_keys"))
    blank = F.col("key") == ""
    held = keys.groupBy("batch_id", "kind").agg(
        F.sum("lines").alias("lines"), F.sum(F.when(blank, F.col("lines"))).alias("blank_lines"), F.count_if(~blank).alias("keys")
    )
    return files.distinct().join(held, ["batch_id", "kind"], "left").join(unknown, ["batch_id", "kind"], "left").fillna(0)


def _folded(key: Column) -> Column:
    return F.translate(key, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _shortened(text: Column, edits: int = EDITS) -> Column:
    """Every text that leaving out up to ``edits`` characters gives."""
    out = F.array(text)
    for _ in range(edits):
        shorter = F.flatten(F.transform(out, lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))),
        )))
        out = F.array_distinct(F.concat(out, shorter))
    return out


def _piece(text: Column, length: Column, part: Column, shift: int = 0) -> Column:
    """The third number ``part`` that a text of ``length`` has, read from ``text`` at this shift, with what it is a third of."""
    third = F.floor(length / 3).cast("int")
    size = F.when(part < 2, third).otherwise(length - 2 * third)
    return F.concat_ws("\n", length, part, F.substring(text, third * part + 1 + shift, size))


def _entries(known: DataFrame) -> DataFrame:
    """``known_entry`` for every way to leave up to two characters out of ``known_text``; of a long one, its thirds.

    Every known key is taken apart here, so the ways are rows of numbers and
    the text is cut by plain expressions, which Spark compiles.  Entries are
    hashes: keys that meet by chance are told apart by their distance.
    """
    size = F.length("known_text")
    rows = known.select("*", F.explode(F.sequence(F.lit(0), F.when(size <= LONG, size).otherwise(2))).alias("second"))
    # Character 0 is none, so 0 and 0 leave the text as it is.
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.when(size <= LONG, F.greatest(F.col("second") - 1, F.lit(0))).otherwise(0))).alias("first"))
    text, first, second = F.col("known_text"), F.col("first"), F.col("second")
    left = F.concat(F.substring(text, F.lit(1), first - 1), F.substring(text, first + 1, second - first - 1), F.substring(text, second + 1, size))
    entry = F.when(size <= LONG, left).otherwise(_piece(text, size, second))
    return rows.select(*known.columns, F.xxhash64(entry).alias("known_entry"))


def key_suggestions(request_line: DataFrame, patient: DataFrame, specimen: DataFrame) -> DataFrame:
    """For every unknown key the known ones that the fewest edits give, two at most.

    An edit inserts, removes or replaces a character; a-z count as A-Z.  Two
    keys within two edits become equal once up to two characters are left out
    of each, so keys meet in an ordinary join on what is left, and only those
    are compared.  Of three thirds of a long key, two edits leave one as it
    was; such keys meet on their thirds.
    """
    lines = typed_keys(request_line).groupBy("key_type", "key").agg(F.count(F.lit(1)).alias("lines"))
    known = known_keys(patient, specimen)
    unknown = staged(unknown_keys(lines, known), "unknown-keys")
    asked = unknown.select("key_type", "key", _folded(F.col("key")).alias("text"))
    length = F.length("text")
    longer = F.filter(F.transform(F.sequence(F.lit(-EDITS), F.lit(EDITS)), lambda d: length + d), lambda n: n > LONG)
    entries = F.when(length <= LONG + EDITS, _shortened(F.col("text"))).otherwise(F.array().cast("array<string>"))
    thirds = F.flatten(F.transform(longer, lambda n: F.array(
        *(_piece(F.col("text"), n, F.lit(part), shift) for part in range(3) for shift in range(-EDITS, EDITS + 1))
    )))
    asked = asked.select("key_type", "key", "text", F.explode(F.array_distinct(F.concat(entries, thirds))).alias("entry"))
    asked = asked.withColumn("entry", F.xxhash64("entry"))

    found = None
    for key_type, table in known.items():
        stored = _entries(table.distinct().withColumn("known_text", _folded(F.col("known"))))
        pairs = stored.join(asked.where(F.col("key_type") == key_type), F.col("known_entry") == F.col("entry"))
        found = pairs if found is None else found.unionByName(pairs)
    edits = F.levenshtein("text", "known_text", EDITS)
    found = found.select("key_type", F.col("key").alias("unknown_key"), F.col("known").alias("suggestion"), edits.alias("edits")).where("edits >= 0").distinct()
    least = F.min("edits").over(Window.partitionBy("key_type", "unknown_key"))
    found = found.withColumn("least", least).where("edits = least")
    counts = unknown.select(F.col("key_type").alias("type"), "key", "lines")
    return found.join(counts, (F.col("key_type") == F.col("type")) & (F.col("unknown_key") == F.col("key"))).select(
        "key_type", "unknown_key", "suggestion", "edits", "lines"
    )
