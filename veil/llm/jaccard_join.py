"""Link texts whose sets of word n-grams are nearly equal, exactly and without comparing all pairs.

1. The range of n-gram hashes is cut into more parts than two similar sets can
   differ in, so similar sets agree in a whole part. Parts that hold only
   n-grams of common passages are left out where enough others must agree. Sets
   that agree in a part are chained, never paired, which gives loose clusters.
2. Inside a cluster, an index lists each n-gram's sets by position, in order of
   size; entries behind the current set are skipped. The overlaps of a set with
   all others are derived from those of a similar set by the n-grams in which
   the two differ.
3. The links found are chained into components.

Large clusters are cut into blocks, and each pair of blocks is a group of its
own, so no task has to hold a whole cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from veil.common import read_table, work_dir
from veil.llm.components import connected_components
from veil.llm.texts import annotate

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
# Members of clusters, of about 30 bytes each, that may be sent to every executor.
BROADCAST_ROWS = 1_000_000
# N-grams are counted by slot of their hash; those of few texts weigh RARE times as much as common ones.
SLOTS = 1 << 20
RARE = 16
# Parts beyond the least number, so that sets can leave their lightest parts out.
SPARE_PERCENT = 25


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams & np.uint64(SLOTS - 1)).astype(np.int64)


def ngram_set(text: str, width: int) -> np.ndarray:
    """Sorted hashes of a text's distinct word n-grams; a shorter text is one n-gram, an empty one none.

    Words are separated by ASCII white space, and A to Z count as lower case.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(len(words) - width + 1, 1)
    grams = np.full(n, min(len(words), width), np.uint64)
    for k in range(min(len(words), width)):
        grams = grams * _ODD + h[k:k + n]
    return np.unique(_mixed(grams))


def size_classes(percent: int, most: int = 1 << 40) -> np.ndarray:
    """Lower ends of size classes such that similar sets are in the same class or in adjacent ones."""
    ends = [1]
    while ends[-1] < most:
        ends.append(ends[-1] * 100 // percent + 1)
    return np.array(ends)


def gram_weights(docs: DataFrame, text_col: str, width: int) -> np.ndarray:
    """Per slot of n-gram hashes, the weight of its n-grams: 1 if many texts hold them, else ``RARE``.

    All texts are counted. Weights only order the parts of a set, so n-grams that
    fall into one slot cost time at most, never a link. Every task adds up its own
    counts first, and the driver gets one number per slot.
    """
    chunk = 4096

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts[_slots(ngram_set(text.as_py() or "", width))] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SLOTS // chunk), pa.int64()), pa.array(list(counts.reshape(-1, chunk)))],
            names=["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, row in enumerate(batch.column("chunk").to_pylist()):
                sums[row] = sums.get(row, 0) + batch.column("counts")[k].values.to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array(list(sums.values()), pa.list_(pa.int64()))],
            names=["chunk", "counts"])

    schema = "chunk bigint, counts array<bigint>"
    table = docs.select(text_col).mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).toArrow()
    counts = np.zeros((SLOTS // chunk, chunk), np.int64)
    for k, row in enumerate(table["chunk"].to_pylist()):
        counts[row] = table["counts"][k].values.to_numpy()
    usual = np.median(counts)
    return np.where(counts.ravel() > usual + 5 * np.sqrt(usual + 1), 1, RARE).astype(np.uint8)


def part_keys(grams: np.ndarray, percent: int, classes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Keys of a set's parts, for its own size class and the next; similar sets share at least one.

    Sets of a class differ in up to ``differing`` n-grams, so similar ones agree in
    all but that many parts. Each set leaves out as many parts as are sure to
    agree, less one: the lightest, which are empty or hold only n-grams of common
    passages. The heaviest part in which two sets agree is then left out by neither.
    """
    keys = []
    own = int(np.searchsorted(classes, len(grams), side="right")) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(grams * _ODD))])
    weighed = np.concatenate([[0], np.cumsum(weights[_slots(grams)], dtype=np.int64)])
    for size_class in (own, own + 1):
        differing = (100 - percent) * 2 * (int(classes[size_class + 1]) - 1) // (100 + percent)
        n = differing + 1 + 3 + differing * SPARE_PERCENT // 100
        edges = (np.arange(1, n, dtype=np.uint64) * np.uint64((1 << 64) // n))
        cuts = np.concatenate([[0], np.searchsorted(grams, edges), [len(grams)]])
        content = sums[cuts[1:]] - sums[cuts[:-1]]
        named = _mixed(content * _ODD + np.arange(n, dtype=np.uint64) * _MIX + np.uint64(size_class))
        lightest_first = np.lexsort((named, weighed[cuts[1:]] - weighed[cuts[:-1]]))
        keys.append(named[lightest_first[n - differing - 1:]])
    return np.concatenate(keys)


def _chain(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each key once with its least id, and distinct links from the other ids of a key to the least."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    least = ids[first][np.cumsum(first) - 1]
    links = np.unique(np.stack([ids, least], 1)[ids != least], axis=0).reshape(-1, 2)
    return keys[first], ids[first], links[:, 0], links[:, 1]


def _loose_links(sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that chain the nodes of all sets with a common key.

    A set's node is its least key. Copies and most near copies have the same node,
    so they need no link, while a link of their ids would be found once per key.
    Keys are chained within a batch first; only the least node of each goes on, so a
    key that very many sets share adds one row per batch to the shuffle.
    """
    def within_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("keys")
            per_row = np.diff(lists.offsets.to_numpy())
            ids = np.repeat(batch.column("node").to_numpy(), per_row)
            keys, ids, a, b = _chain(lists.flatten().to_numpy(), ids)
            # A link is dealt out by its own id and keeps the least in column b.
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([keys, a])), pa.array(np.concatenate([ids, a])),
                 pa.array(np.concatenate([np.zeros(len(ids), np.int64), b]),
                          mask=np.arange(len(ids) + len(a)) < len(ids))], names=["key", "a", "b"])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids = [], []
        for batch in batches:
            is_link = batch.column("b").is_valid()
            links = batch.filter(is_link)
            yield links.select(["a", "b"])
            rest = batch.filter(pa.compute.invert(is_link))
            keys.append(rest.column("key").to_numpy())
            ids.append(rest.column("a").to_numpy())
        if keys:
            _, _, a, b = _chain(np.concatenate(keys), np.concatenate(ids))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    keyed = sets.select("node", "keys").mapInArrow(within_batch, "key bigint, a bigint, b bigint")
    return keyed.repartition("key").mapInArrow(across, "a bigint, b bigint")


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets at ``percent`` Jaccard similarity, enough to connect every component of them."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    _, tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    position = np.repeat(np.arange(len(order)), sizes)
    members = np.split(tokens, np.cumsum(sizes)[:-1])
    # Each token's sets by position; ``begin`` moves past those that are done.
    lists = position[np.argsort(tokens, kind="stable")]
    ends = np.cumsum(np.bincount(tokens))
    begin = ends - np.bincount(tokens)

    def counted(of: np.ndarray) -> np.ndarray:
        n = ends[of] - begin[of]
        at = np.repeat(begin[of] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return np.bincount(lists[at], minlength=len(order)).astype(np.int32)

    component = np.arange(len(order))
    similar_to: dict[int, int] = {}
    overlaps: dict[int, np.ndarray] = {}
    links = []
    for i, own in enumerate(members):
        begin[own] += 1
        last = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        if (component[i + 1:last] == component[i]).all():
            continue
        near = similar_to.get(i)
        if near is None:
            shared = counted(own)
        else:
            other = members[near]
            shared = (overlaps[near] + counted(np.setdiff1d(own, other, assume_unique=True))
                      - counted(np.setdiff1d(other, own, assume_unique=True)))
        later = np.arange(i + 1, last)
        both = shared[i + 1:last].astype(np.int64)
        linked = later[100 * both >= percent * (sizes[i] + sizes[i + 1:last] - both)]
        if len(linked):
            overlaps[i] = shared
            similar_to.update(dict.fromkeys(linked.tolist(), i))
            for j in linked:
                if component[j] != component[i]:
                    links.append((order[i], order[int(j)]))
                    component[component == component[j]] = component[i]
    return links


def _links_in_groups(width: int, percent: int):
    """Find the links of each group of rows (group, id, text); a group's rows follow each other."""
    def find(ids: list[int], texts: list[str]) -> pa.RecordBatch:
        sets = [ngram_set(t or "", width) for t in texts]
        links = similar_links(sets, percent) if len(sets) > 1 else []
        return pa.RecordBatch.from_arrays(
            [pa.array([ids[i] for i, _ in links], pa.int64()), pa.array([ids[j] for _, j in links], pa.int64())],
            names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, texts = None, [], []
        for batch in batches:
            for key, i, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != group and ids:
                    yield find(ids, texts)
                    ids, texts = [], []
                group = key
                ids.append(i)
                texts.append(text)
        if ids:
            yield find(ids, texts)

    return run


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                       percent: int = 80, block_texts: int = 1000, block_grams: int = 1_000_000) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the smallest id that links reach from it.

    Two texts are linked if their sets of ``width``-word n-grams have a Jaccard
    similarity of ``percent`` or more. Texts without words, null ones included, are
    linked to nothing. Rows that repeat an id share its links; a row without an id
    has no component. ``block_texts`` and ``block_grams`` bound what one group holds.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "jaccard")
    classes = size_classes(percent)
    weights = spark.sparkContext.broadcast(gram_weights(docs, text_col, width))

    def sketch():
        def run(texts: list[str]) -> list[pa.Array]:
            sets = [ngram_set(t, width) for t in texts]
            keys = [part_keys(s, percent, classes, weights.value).view(np.int64) if len(s) else np.empty(0, np.int64)
                    for s in sets]
            whole = [np.array([s.sum(), _mixed(s * _ODD).sum()], np.uint64).view(np.int64) for s in sets]
            return [pa.array([len(s) for s in sets], pa.int64()), pa.array([w[0] for w in whole], pa.int64()),
                    pa.array([w[1] for w in whole], pa.int64()),
                    pa.array([k.min(initial=np.iinfo(np.int64).max) for k in keys], pa.int64()),
                    pa.array(keys, pa.list_(pa.int64()))]
        return run

    fields = [StructField(n, LongType()) for n in ("n", "sum_a", "sum_b", "node")]
    fields.append(StructField("keys", ArrayType(LongType())))
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    annotate(texts, "text", fields, sketch).drop("text").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    filled = sets.filter("n > 0 and id is not null")

    # Equal sets are one class, of which the least id stands for all.
    equal = filled.groupBy("n", "sum_a", "sum_b").agg(F.min("id").alias("b"), F.min("node").alias("node"))
    copies = (filled.select("id", "n", "sum_a", "sum_b").join(equal.drop("node"), ["n", "sum_a", "sum_b"])
              .filter("id != b").select(F.col("id").alias("a"), "b"))
    loose = connected_components(_loose_links(filled)).withColumnRenamed("id", "node")
    clustered = (equal.join(loose, "node", "left")
                 .select(F.col("b").alias("id"), "n", F.coalesce("component", "node").alias("component")))
    totals = clustered.groupBy("component").agg(F.count("*").alias("texts"), F.sum("n").alias("grams")).filter("texts > 1")
    blocks = F.ceil(F.greatest(F.col("texts") / block_texts, F.col("grams") / block_grams)).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    (clustered.join(totals.withColumn("blocks", blocks), "component").select("id", "component", "blocks", own.alias("own"))
     .distinct().write.parquet(f"{folder}/members"))
    members = spark.read.parquet(f"{folder}/members")
    if members.count() <= BROADCAST_ROWS:
        # Then texts outside every cluster need not be shuffled.
        members = F.broadcast(members)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    grouped = (texts.join(members, "id").select("id", "text", "component", "own", other.alias("other"))
               .select(F.concat_ws(":", "component", F.least("own", "other"), F.greatest("own", "other")).alias("group"),
                       "id", "text"))
    links = (grouped.repartition("group").sortWithinPartitions("group")
             .mapInArrow(_links_in_groups(width, percent), "a bigint, b bigint"))
    found = connected_components(links.union(copies))
    return (sets.select("id", "n").join(found, "id", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share 85 percent of their four-word n-grams."""
    return jaccard_components(read_table(spark, sf_dir, "documents"), width=4, percent=85)


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component: that of the smallest ``doc_id``.

    Of rows equal in id and text one stays. Rows without an id all stay.
    """
    found = jaccard_components(docs)
    dropped = found.filter("component_id != doc_id").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = found.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)
