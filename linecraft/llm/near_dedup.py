"""Near-duplicate documents by Order MinHash and banded alignment.

A sketch holds, for each of several hash functions, the few word runs (k-mers) with
the smallest hashes, in the order in which they stand in the text; repeated runs
are told apart by their occurrence number. Texts that agree in a sketch value are a
group, and each is compared with the group's leader, the member that meets most others.
Links stand only if the aligned words make up most of the longer text.

In groups that this leaves in several classes, members of different classes are aligned
if they share enough words. Near copies differ in few words, so of the words that are
rarest in the group each must have one that the other has too. Members that share only
what the whole group has in common, such as a passage, never meet. One link between two
classes is enough to join them. Linked documents form classes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.llm.rows import IDENTITY, keep_listed, row_identity
from linecraft.llm.spans import TextBlock, mix, text_slices
from linecraft.operators.graph import components
from linecraft.session import checkpoint_root, fresh_dir

# Groups with more words and sketches than this are dealt over several tasks.
PART_WORDS = 1_000_000


@dataclass(frozen=True)
class NearCopies:
    """What counts as a near copy, and how hard to look for them.

    With every fifth word changed, two texts still share 3 of 7 of their two-word runs.
    They agree in a sketch value of three runs with a chance of 0.08, and in one of 48
    with 0.98; changes at random places leave more runs, and a chance of 0.995.
    """

    run_words: int = 2
    similarity: float = 0.8
    sketches: int = 48
    runs_per_sketch: int = 3
    # Texts up to this length have so few runs that they also get sketches of one run less.
    short_words: int = 64


def sketch(block: TextBlock, how: NearCopies) -> np.ndarray:
    """One row of sketch values per text; rows of texts without a full run are 0.

    The second half of a row holds the sketches of one run less.
    """
    out = np.zeros((block.n, 2 * how.sketches), np.uint64)
    first, keys = block.windows(how.run_words)
    if not len(keys):
        return out
    text = block.word_text[first]
    keys = _labelled(keys, text, block.n)
    begins = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
    texts = text[begins]
    size = np.diff(np.append(begins, len(keys)))
    factors = mix(np.arange(1, how.sketches + 1, dtype=np.uint64)) | np.uint64(1)
    largest = np.uint64(2**64 - 1)
    for j, factor in enumerate(factors):
        rank = keys * factor
        places = []
        for _ in range(how.runs_per_sketch):
            least = np.minimum.reduceat(rank, begins)
            hits = np.flatnonzero(rank == np.repeat(least, size))
            _, one = np.unique(text[hits], return_index=True)
            places.append(hits[one])
            rank[hits[one]] = largest
        for column, chosen in ((j, places), (how.sketches + j, places[:-1])):
            value = np.full(len(texts), factor)
            for place in np.sort(chosen, axis=0):
                value = mix(value * np.uint64(31) + keys[place])
            out[texts, column] = value
    return out


def _labelled(keys: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Keys changed so that a text's second, third, ... occurrence of one differs from the first."""
    own = keys ^ mix(np.arange(n, dtype=np.uint64))[text]
    order = np.argsort(own, kind="stable")
    ordered = own[order]
    at = np.arange(len(keys))
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    number = np.empty(len(keys), np.uint64)
    number[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(keys + number * np.uint64(0xD6E8FEB86659FD93))


def aligned_words(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Longest common subsequence of two word sequences that stays within ``band`` of the diagonal.

    The row of the alignment table is one large integer with a bit per word of
    ``b`` inside the band; a row takes a few operations on it.
    """
    if len(a) == len(b) and (a == b).all():
        return len(a)
    masks: dict[int, int] = {}
    for j, word in enumerate(b.tolist()):
        masks[word] = masks.get(word, 0) | (1 << j)
    width = 2 * band + 1
    full = (1 << width) - 1
    row, low, total = full, -band, 0
    # Bit k of ``row`` stands for word low + k of ``b``; a cleared bit is a matched word.
    for word in a.tolist():
        mask = masks.get(word, 0)
        mask = (mask >> low if low >= 0 else mask << -low) & full
        met = row & mask
        row = ((row + met) | (row - met)) & full
        total += not row & 1
        row = (row >> 1) | (1 << (width - 1))
        low += 1
    return total + width - row.bit_count()


def _common_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two texts share in any order; never less than their aligned words."""
    place = np.unique(np.concatenate((a, b)), return_inverse=True)[1]
    n = len(a) + len(b)
    return int(np.minimum(np.bincount(place[:len(a)], minlength=n), np.bincount(place[len(a):], minlength=n)).sum())


def similar(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether the aligned words make up at least ``least`` of the longer text."""
    longer = max(len(a), len(b))
    if min(len(a), len(b)) < least * longer or _common_words(a, b) < least * longer:
        return False
    # Aligned words stand no further apart than the words left out of either text.
    band = int((1 - least) * longer) + 1
    return aligned_words(a, b, band) >= least * longer


def _prepare(docs: DataFrame, key: str, text: str, how: NearCopies, place: str) -> DataFrame:
    """Write each row's identity, sketch and words (as 16-bit codes), and read them back."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for a, b in text_slices(batch.column(at)):
                part = batch.slice(a, b - a)
                block = TextBlock(part.column(at))
                words = mix(block.word_hash)
                codes = (words >> np.uint64(48)).astype(np.uint16)
                bounds = block.word_bounds
                # Two order-dependent sums over the word hashes tell exact copies.
                place_in_text = (np.arange(len(words)) - bounds[block.word_text]).astype(np.uint64)
                sums = []
                for seed in (3, 5):
                    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(
                        mix(words + mix(place_in_text * np.uint64(seed))), dtype=np.uint64)))
                    sums.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
                sizes = np.where(block.n_words <= how.short_words, 2, 1) * how.sketches
                values = [v[:n] for v, n in zip(sketch(block, how).view(np.int64), sizes)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in range(at)), pa.array(block.n_words),
                     *map(pa.array, sums), pa.array(values, pa.list_(pa.int64())),
                     pa.array([codes[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:])])],
                    names=[*batch.schema.names[:at], "n_words", "copy_a", "copy_b", "sketch", "codes"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"),
                       *row_identity(key, text), F.col(text).alias("text"))
    schema = T.StructType([*rows.schema.fields[:-1], *T.DataType.fromDDL(
        "n_words bigint, copy_a bigint, copy_b bigint, sketch array<bigint>, codes binary").fields])
    rows.mapInArrow(run, schema).write.option("compression", "zstd").parquet(place)
    return docs.sparkSession.read.schema(schema).parquet(place)


def _confirmed(pairs: DataFrame, rows: DataFrame, least: float) -> DataFrame:
    """The (node, leader) pairs whose texts align."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar(np.frombuffer(a, np.uint16), np.frombuffer(b, np.uint16), least)
                    for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    words = rows.select("row", "codes")
    # Aligning takes long for the few bytes of a pair, so pairs are dealt over all tasks.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.join(words.toDF("node", "node_words"), "node") \
        .join(words.toDF("leader", "leader_words"), "leader") \
        .select("node", "leader", "node_words", "leader_words") \
        .repartition(tasks, "node", "leader").mapInArrow(run, "node bigint, leader bigint")


def _groups(spread: DataFrame) -> DataFrame:
    """The rows of ``spread`` whose bucket has other rows too, with the bucket's size."""
    sizes = spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    # Plain tables on both sides let Spark split the rows of a very large bucket.
    return spread.join(sizes, "bucket").checkpoint()


def _alike(a: str, b: str, how: NearCopies) -> Column:
    """Whether two lengths are close enough for near copies."""
    return F.least(a, b) >= how.similarity * F.greatest(a, b)


def _with_leader(groups: DataFrame, rank: Column, how: NearCopies) -> DataFrame:
    """Each member with the member of its bucket that has the highest ``rank``, and that rank."""
    first = F.max(F.struct(rank.alias("rank"), F.col("node").alias("leader"),
                           F.col("n_words").alias("leader_length"))).alias("first")
    leaders = groups.groupBy("bucket").agg(first).select("bucket", "first.*")
    return groups.join(leaders, "bucket").filter("node != leader") \
        .filter(_alike("n_words", "leader_length", how)).select("node", "leader", "rank")


def _across(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The distinct pairs whose texts are in different classes."""
    return pairs.select(F.least("node", "leader").alias("node"), F.greatest("node", "leader").alias("leader")) \
        .distinct().join(labels, "node", "left").join(labels.toDF("leader", "leader_label"), "leader", "left") \
        .filter(F.coalesce("label", "node") != F.coalesce("leader_label", "leader")).select("node", "leader")


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` after the classes that ``links`` connect have become one."""
    ends = labels.toDF("leader", "leader_label")
    between = links.join(labels, "node", "left").join(ends, "leader", "left").select(
        F.coalesce("label", "node").alias("node"), F.coalesce("leader_label", "leader").alias("leader"))
    merged = components(between).toDF("label", "new_label")
    known = labels.join(merged, "label", "left").select("node", F.coalesce("new_label", "label").alias("label"))
    alone = merged.join(labels.select("node"), F.col("label") == F.col("node"), "left_anti").toDF("node", "label")
    return known.unionByName(alone).checkpoint()


def _open_groups(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """The groups that still hold more than one class, with each row's class as ``label``."""
    labelled = groups.filter("size > 2").join(labels, "node", "left") \
        .withColumn("label", F.coalesce("label", "node"))
    mixed = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                           F.sum("n_words").alias("words")).filter("low < high")
    return labelled.join(mixed.select("bucket", "words"), "bucket").checkpoint()


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions in all ranges of the given ``size`` that begin at ``first``."""
    ends = np.cumsum(size)
    return np.repeat(first - ends + size, size) + np.arange(ends[-1])


def sharing_words(codes: np.ndarray, length: np.ndarray, partners: Callable[[int, np.ndarray], np.ndarray],
                  least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each text with those others that have at least ``least`` of the longer one's words, in any order.

    ``codes`` holds the words of all texts, one after another. ``partners(text, others)`` says
    which of the others a text may be paired with. Repeated words count as often as they occur.

    A text may lack so few of another's words that one of its rarest words, one more than it
    may lack, must be in the rarest words of the other. Only such texts are compared in full.
    """
    text = np.repeat(np.arange(len(length)), length)
    _, word, often = np.unique(_labelled(codes.astype(np.uint64), text, len(length)),
                               return_inverse=True, return_counts=True)
    rarity = np.empty(len(often), np.int64)
    rarity[np.argsort(often, kind="stable")] = np.arange(len(often))
    words = np.sort(text * len(often) + rarity[word]) - text * len(often)
    begins = np.cumsum(length) - length

    may_lack = length - np.ceil(least * length - 1e-9).astype(np.int64)
    rare = np.flatnonzero(np.arange(len(words)) - begins[text] <= may_lack[text])
    holders = np.bincount(words[rare], minlength=len(often))
    rare = rare[holders[words[rare]] > 1]
    held_by = text[rare][np.argsort(words[rare], kind="stable")]
    holders[holders == 1] = 0
    first = np.cumsum(holders) - holders
    own = np.zeros(len(often), bool)
    for chosen in np.split(rare, np.flatnonzero(np.diff(text[rare])) + 1) if len(rare) else ():
        one = text[chosen[0]]
        met = np.zeros(len(length), bool)
        met[held_by[_ranges(first[words[chosen]], holders[words[chosen]])]] = True
        others = np.flatnonzero(met)
        longer = np.maximum(length[one], length[others])
        others = others[partners(one, others) & (np.minimum(length[one], length[others]) >= least * longer)]
        if len(others):
            mine = words[begins[one]:begins[one] + length[one]]
            own[mine] = True
            size = length[others]
            shared = np.add.reduceat(own[words[_ranges(begins[others], size)]], np.cumsum(size) - size, dtype=np.int64)
            own[mine] = False
            yield one, others[shared >= least * np.maximum(length[one], size)]


def joining_pairs(codes: np.ndarray, length: np.ndarray, label: np.ndarray,
                  partners: Callable[[int, np.ndarray], np.ndarray], least: float) -> list[tuple[int, int]]:
    """Pairs whose near copies join all classes between which any of the texts are near copies.

    ``label`` holds each text's class so far. Two classes become one with the first near copies
    found, and their members aren't compared any more. The last text left to compare with
    another is paired unseen, so that most alignments can be dealt over all tasks. There are
    at most two pairs per text, however many near copies it has.
    """
    label = label.copy()
    ends = np.cumsum(length)
    pairs = []

    def in_other_class(one: int, others: np.ndarray) -> np.ndarray:
        apart = label[others] != label[one]
        apart[apart] = partners(one, others[apart])
        return apart

    for one, others in sharing_words(codes, length, in_other_class, least):
        words = codes[ends[one] - length[one]:ends[one]]
        while len(others):
            other, others = others[0], others[1:]
            if not len(others):
                pairs.append((int(one), int(other)))
            elif similar(words, codes[ends[other] - length[other]:ends[other]], least):
                pairs.append((int(one), int(other)))
                label[label == label[other]] = label[one]
                others = others[label[others] != label[one]]
    return pairs


def _joining_pairs(groups: DataFrame, rows: DataFrame, how: NearCopies) -> DataFrame:
    """Pairs whose near copies join all classes of a group that have any between them.

    Two texts are compared in the first group only that they have in common. Large groups are
    cut into parts, and each two parts meet in a task of their own, so no task holds more than
    two parts.
    """
    def meet(table: pa.Table) -> pa.Table:
        node, length, label, part = (table[c].to_numpy() for c in ("node", "n_words", "label", "part"))
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        before = table["before"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)

        def partners(one: int, others: np.ndarray) -> np.ndarray:
            in_turn = node[others] > node[one] if low == high else (part[others] == high) & (part[one] == low)
            in_turn[in_turn] = ~(before[others[in_turn]] == before[one]).any(axis=1)
            return in_turn

        codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint16)
        pairs = np.array(joining_pairs(codes, length, label, partners, how.similarity), np.int64).reshape(-1, 2)
        return pa.table({"node": node[pairs[:, 0]], "leader": node[pairs[:, 1]]})

    # A text's sketch values take room beside its words.
    parts = F.ceil((F.col("words") + F.col("size") * how.sketches) / PART_WORDS)
    dealt = groups.withColumn("part", F.pmod(F.xxhash64("node"), parts)) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))) \
        .select("bucket", "node", "n_words", "label", "part", F.least("part", "other").alias("low"),
                F.greatest("part", "other").alias("high"))
    # The sketch values before the group's own: texts that agree in one of them have met there.
    before = F.slice("sketch", F.lit(1), F.array_position("sketch", F.col("bucket")).cast("int") - 1)
    return dealt.join(rows.select(F.col("row").alias("node"), "codes", "sketch"), "node") \
        .withColumn("before", before).drop("sketch") \
        .groupBy("bucket", "low", "high").applyInArrow(meet, "node bigint, leader bigint")


def find_classes(rows: DataFrame, how: NearCopies) -> DataFrame:
    """Each distinct text that has near copies, as ``node``, with the ``label`` of its class."""
    # In shorter texts a single word is more than may differ.
    long_enough = F.col("n_words") * (1 - how.similarity) >= how.similarity - 1e-9
    nodes = rows.filter(long_enough & (F.col("n_words") >= how.run_words)) \
        .groupBy("copy_a", "copy_b", "n_words").agg(F.min(F.struct("row", "sketch")).alias("best")) \
        .select(F.col("best.row").alias("node"), "n_words", F.explode("best.sketch").alias("bucket"))
    groups = _groups(nodes)
    # An original from which many copies stem meets more of them than any copy does.
    met = groups.groupBy("node").agg(F.sum("size").alias("met"))
    led = _with_leader(groups.join(met, "node"), F.struct("met", F.xxhash64("bucket", "node")), how).checkpoint()
    # Most texts of a large class need no more than the best of their leaders.
    best = led.groupBy("node").agg(F.max(F.struct("rank.met", "leader")).alias("best")).select("node", "best.leader")
    labels = components(_confirmed(best, rows, how.similarity))
    labels = _joined(labels, _confirmed(_across(led, labels), rows, how.similarity))

    unsettled = _open_groups(groups, labels)
    return _joined(labels, _confirmed(_joining_pairs(unsettled, rows, how), rows, how.similarity))


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                how: NearCopies = NearCopies()) -> DataFrame:
    """Each row of ``docs`` with its class: id, identity, class id and size, and whether it stays.

    The row with the smallest id of a class stays (null ids last). Copies with the
    same words are always one class, and texts without words stay by themselves.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = _prepare(docs, key, text, how, fresh_dir(spark, "near_dedup"))
    same = ["copy_a", "copy_b", "n_words"]
    wordy = rows.filter("n_words > 0")
    joined = find_classes(rows, how)
    copies = wordy.groupBy(*same).agg(F.min("row").alias("node"))
    labelled = copies.join(joined, "node", "left") \
        .select(*same, F.coalesce("label", "node").alias("label")).checkpoint()
    alone = rows.filter("n_words = 0").select("row", "id", *IDENTITY, F.col("row").alias("label"))
    members = wordy.join(labelled, same).select("row", "id", *IDENTITY, "label").unionByName(alone) \
        .checkpoint()
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    heads = members.groupBy("label").agg(first, F.count(F.lit(1)).alias("class_size")).checkpoint()
    return members.join(heads, "label").select(
        F.col("id").alias(key), *IDENTITY, F.col("first.id").alias("class_id"), "class_size",
        (F.col("row") == F.col("first.row")).alias("kept"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     how: NearCopies = NearCopies()) -> DataFrame:
    """``docs`` with one row left of each class of near copies."""
    return keep_listed(docs, near_groups(docs, key, text, how).filter("kept"), key, text)


def near_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Class all of the folder's ``documents`` by near copies."""
    return near_groups(spark.read.parquet(f"{folder}/documents.parquet")) \
        .select("doc_id", "class_id", "class_size", "kept")
