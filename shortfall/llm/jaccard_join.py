"""Exact Jaccard join of documents on word n-grams, by vertical partitioning.

N-grams have one global order, that of their keys. Cutting it into fragments
cuts every document's set the same way, and serves twice. First, two sets that
differ in k n-grams at most agree on a whole fragment if there are more than k
of them, so equal fragments find every candidate pair. Small fragments, in which
unlike documents often agree, are spared as far as that allows. Second, overlaps
are counted fragment by fragment and summed per pair, so a very long document
never meets another as a whole. Before that, histograms of the n-grams' keys rule
out the pairs that have too little in common, which are most.

Groups of near copies are not compared pair by pair. Equal sets are one node.
If more than ``SMALL_GROUP`` documents share a fragment, they are compared with
the first of them only, their center; what is linked that way is one component
already. Two members that
the center does not link can still be alike, but only if they have enough of the
center in common, or n-grams that the center lacks. A prefix of those n-grams
finds such pairs, which edits made one by one hardly ever form; they too are
compared only as far as their histograms leave it open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortfall.llm.graph import by_id, components
from shortfall.llm.textscan import grams, mix, slices, text_bytes, words
from shortfall.llm.workers import map_batches
from shortfall.session import remove_stages, stage_table

OVERLAP_FRAGMENTS = 4
SMALL_GROUP = 8
LOOK_AHEAD = 64


def gram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams in order: where each text's start, and the keys."""
    w = words(*text_bytes(texts), fold_case=True)
    doc, key = grams(w, n)
    count = np.bincount(w.doc, minlength=len(texts))
    short = np.flatnonzero((count > 0) & (count < n))  # the whole sequence is one n-gram
    if len(short):
        first = np.cumsum(count) - count
        whole = [mix(np.array([hash(tuple(w.key[first[i] : first[i] + count[i]].tolist())) & (2**63 - 1)], np.uint64))[0] for i in short]
        order = np.argsort(np.concatenate([doc, short]), kind="stable")
        doc, key = np.concatenate([doc, short])[order], np.concatenate([key, np.array(whole, np.uint64)])[order]
    at = np.searchsorted(doc, np.arange(len(texts) + 1))
    for a, b in zip(at.tolist(), at[1:].tolist()):
        key[a:b].sort()
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    return np.searchsorted(doc[new], np.arange(len(texts) + 1)), key[new]


def fragment_plan(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For bands of set sizes: where each begins, its number of fragments, and the differences a linked pair may have.

    Sets that link lie in one band or in neighbouring ones. There are more
    fragments than needed, so that each set can leave out its smallest ones.
    """
    begin = [1]
    while begin[-1] <= largest:
        begin.append(max(begin[-1] + 1, 100 * (begin[-1] - 1) // percent + 1))
    begin.append(max(begin[-1] + 1, 100 * (begin[-1] - 1) // percent + 1))
    begin.append(begin[-1] + 1)
    top = np.array(begin[1:]) - 1
    differ = 2 * top * (100 - percent) // (100 + percent)
    return np.array(begin[:-1]), np.where(differ == 0, 1, differ + 3 + differ // 4), differ


def fragments(at: np.ndarray, key: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and signature of every fragment by which texts are found.

    These are a text's largest fragments, one more than those in which a linked
    text may differ. The largest fragment that two linked texts have in common is
    among them for both, as all others in common come after it.
    """
    size = np.diff(at)
    begin, number, differ = fragment_plan(percent, int(size.max(initial=1)))
    doc, out = [], []
    owner = np.repeat(np.arange(len(size)), size)
    for up in (0, 1):
        band = np.searchsorted(begin, size, "right") - 1 + up
        parts = number[band]
        place = ((key >> np.uint64(32)) * parts[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (owner[1:] != owner[:-1]))) if len(key) else np.zeros(0, np.int64)
        sums = np.add.reduceat(mix(key), first) if len(first) else key
        seed = (band[owner[first]] << 40 | place[first]).astype(np.uint64)
        text, signature = owner[first], mix(sums + mix(seed))
        filled = np.bincount(text, minlength=len(size))
        order = np.lexsort((signature, -np.diff(np.append(first, len(key))), text))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(filled) - filled, filled)
        largest = order[rank <= differ[band[text]]]
        doc.append(text[largest])
        out.append(signature[largest])
        for i in np.flatnonzero((size > 0) & (parts - filled >= parts - differ[band])):
            empty = np.setdiff1d(np.arange(parts[i]), place[at[i] : at[i + 1]])
            doc.append(np.full(len(empty), i))
            out.append(mix(mix((band[i] << 40 | empty).astype(np.uint64))))
    return np.concatenate(doc), np.concatenate(out)


def _columns(names: list[str], *arrays: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([a if isinstance(a, pa.Array) else pa.array(a.view(np.int64) if a.dtype == np.uint64 else a) for a in arrays], names)


def set_sizes(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id, n_shingles, k1, k2``: set size and two digests of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            at, key = gram_sets(part.column("text"), n)
            sums = [np.append(np.uint64(0), np.cumsum(mix(key ^ np.uint64(salt)))) for salt in (1, 2)]
            yield _columns(["doc_id", "n_shingles", "k1", "k2"], part.column("doc_id"), np.diff(at), *(s[at[1:]] - s[at[:-1]] for s in sums))

    return docs.select("doc_id", "text").transform(map_batches, run, "doc_id long, n_shingles long, k1 long, k2 long")


def shared_fragments(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``center, member, large``: pairs of documents that share a fragment.

    Up to ``SMALL_GROUP`` documents with one fragment make all their pairs; of a
    ``large`` group, each is paired with the first.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            doc, signature = fragments(*gram_sets(part.column("text"), n), percent)
            yield _columns(["signature", "doc_id"], signature, part.column("doc_id").to_numpy()[doc])

    def pairs(sign: np.ndarray, doc: np.ndarray, center: int | None) -> Iterator[pa.RecordBatch]:
        """Pairs of whole groups; ``center`` is that of the first group, if it began earlier."""
        start = np.flatnonzero(np.append(True, sign[1:] != sign[:-1]))
        size = np.diff(np.append(start, len(sign)))
        first, large = doc[start], size > SMALL_GROUP
        if center is not None:
            first[0], large[0] = center, True
        first, large, group = np.repeat(first, size), np.repeat(large, size), np.repeat(np.arange(len(size)), size)
        found = [np.stack([first[large], doc[large], large[large]])]
        for lag in range(1, SMALL_GROUP):
            both = (group[lag:] == group[:-lag]) & ~large[lag:]
            found.append(np.stack([doc[:-lag][both], doc[lag:][both], large[lag:][both]]))
        found = np.concatenate(found, axis=1)
        found = np.unique(found[:, found[0] != found[1]], axis=1)
        if found.size:
            yield _columns(["center", "member", "large"], found[0], found[1], found[2].astype(bool))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sign, doc, center = np.zeros(0, np.int64), np.zeros(0, np.int64), None  # the last group so far, or only its center
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            sign, doc = (np.append(held, batch.column(c).to_numpy()) for held, c in ((sign, "signature"), (doc, "doc_id")))
            center = center if sign[0] == last else None
            last = sign[-1]
            begin = int(np.searchsorted(sign, last))
            goes_on = center if begin == 0 else None
            if goes_on is None and len(sign) - begin <= SMALL_GROUP:  # not known yet whether it is large
                if begin:
                    yield from pairs(sign[:begin], doc[:begin], center)
                sign, doc, center = sign[begin:], doc[begin:], None
            else:
                yield from pairs(sign, doc, center)
                sign, doc, center = sign[:0], doc[:0], doc[begin] if goes_on is None else goes_on
        if len(sign):
            yield from pairs(sign, doc, None)

    cuts = docs.select("doc_id", "text").transform(map_batches, cut, "signature long, doc_id long")
    return cuts.repartition("signature").sortWithinPartitions("signature", "doc_id").transform(map_batches, meet, "center long, member long, large boolean").distinct()


def histograms(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id, bins``: how many of a document's n-grams have keys in each of equal ranges, a byte each.

    The number of ranges is a power of two, with two to four n-grams in each on average.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            at, key = gram_sets(part.column("text"), n)
            size = np.diff(at)
            bits = np.frexp(np.maximum(size // 2, 1))[1] - 1
            edge = np.append(0, np.cumsum(1 << bits.astype(np.int64)))
            owner = np.repeat(np.arange(len(size)), size)
            place = edge[owner] + (key >> np.uint64(1) >> (63 - bits[owner]).astype(np.uint64)).astype(np.int64)
            # keys are spread evenly, so no range comes near 255
            bins = np.minimum(np.bincount(place, minlength=edge[-1]), 255).astype(np.uint8)
            yield _columns(["doc_id", "bins"], part.column("doc_id"), pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(edge.astype(np.int32)), pa.py_buffer(bins)]))

    return docs.select("doc_id", "text").transform(map_batches, run, "doc_id long, bins binary")


def possible_links(docs: DataFrame, pairs: DataFrame, n: int, percent: int, bins: DataFrame | None = None) -> DataFrame:
    """The ``center, member`` of ``pairs`` that may link: two sets have no more in common than the smaller count in each range.

    ``bins`` are the documents' :func:`histograms`, if they are at hand already.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, two in enumerate(zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())):
                x, y = (np.frombuffer(b, np.uint8).astype(np.int64) for b in sorted(two, key=len))
                y = y.reshape(len(x), -1).sum(axis=1)
                keep[i] = (100 + percent) * np.minimum(x, y).sum() >= percent * (x.sum() + y.sum())
            yield batch.select(["center", "member"]).filter(pa.array(keep))

    bins = stage_table(histograms(docs, n), "histograms") if bins is None else bins
    of = lambda node, name: bins.select(F.col("doc_id").alias(node), F.col("bins").alias(name))
    both = pairs.join(of("center", "x"), "center").join(of("member", "y"), "member")
    return both.select("center", "member", "x", "y").transform(map_batches, run, "center long, member long").distinct()


def overlaps(docs: DataFrame, pairs: DataFrame, n: int, percent: int | None = None) -> DataFrame:
    """``center, member, n_center, n_member, common, extra`` for pairs of document ids (a written table).

    With ``percent``, ``extra`` are the first of the member's n-grams that the
    center lacks, as many as the member may lack of a linked partner, and one
    more; half of each key is enough to find who shares them. Those that several
    of a center's first members have come last, in one order for all its members:
    what an edited center lacks, nearly all of them share.
    """
    most_lacking = lambda size: 0 if percent is None else size - -(-percent * size // 100) + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            at, key = gram_sets(part.column("text"), n)
            owner = np.repeat(np.arange(part.num_rows), np.diff(at))
            rows = owner * OVERLAP_FRAGMENTS + (key >> np.uint64(62)).astype(np.int64)
            edge = np.searchsorted(rows, np.arange(part.num_rows * OVERLAP_FRAGMENTS + 1)).astype(np.int32)
            each = lambda x: pa.array(np.repeat(x, OVERLAP_FRAGMENTS))
            yield pa.RecordBatch.from_arrays(
                [each(part.column("doc_id").to_numpy()), pa.array(np.tile(np.arange(OVERLAP_FRAGMENTS, dtype=np.int32), part.num_rows)), each(np.diff(at)), pa.ListArray.from_arrays(pa.array(edge), pa.array(key.view(np.int64)))],
                ["member", "fragment", "n_member", "grams"],
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, own, size, seen, held, usual = ["center", "member", "fragment", "n_center", "n_member", "common"], None, 0, None, None, None
        for batch in batches:
            out, extra, last = [], [], []
            lists = batch.column("grams")
            edge, values = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("center", "fragment", "member", "n_member"))))
            for i, (center, fragment, member, n_member) in enumerate(rows):
                here = values[edge[i] : edge[i + 1]]
                if center == member:
                    own, size, held, usual = (center, fragment), n_member, np.append(here, np.uint64(2**64 - 1)), None
                elif own == (center, fragment) and seen != (center, fragment, member):
                    both = held[np.searchsorted(held[:-1], here)] == here
                    out.append((center, member, fragment, size, n_member, int(both.sum())))
                    if usual is None:
                        ahead = [values[edge[k] : edge[k + 1]] for k in range(i, min(i + LOOK_AHEAD, len(rows))) if rows[k][:2] == own] if percent else []
                        found, times = np.unique(np.concatenate([here[:0], *ahead]), return_counts=True)
                        usual = np.append(found[times > 1], np.uint64(2**64 - 1))
                    lacks = here[~both]
                    late = usual[np.searchsorted(usual[:-1], lacks)] == lacks
                    for kept, grams in ((extra, lacks[~late]), (last, lacks[late])):
                        kept.append(grams[: most_lacking(n_member)].astype(np.uint32).view(np.int32))
                seen = (center, fragment, member)
            if out:
                joined = [pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(list(map(len, x)))).astype(np.int32)), pa.array(np.concatenate(x))) for x in (extra, last)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, np.array(out, np.int64).T), *joined], [*names, "extra", "last"])

    wanted = stage_table(pairs.select("center", "member").union(pairs.select("center", "center").distinct()), "wanted")
    ids = stage_table(wanted.select(F.col("member").alias("doc_id")).distinct(), "ids")
    sets = by_id(docs.select("doc_id", "text"), ids, "doc_id", "left_semi").transform(map_batches, cut, "member long, fragment int, n_member long, grams array<long>")
    order = ["center", "fragment", F.col("member") != F.col("center"), "member"]
    dealt = by_id(sets, wanted, "member").repartition("center", "fragment").sortWithinPartitions(*order)
    partial = dealt.transform(map_batches, count, "center long, member long, fragment long, n_center long, n_member long, common long, extra array<int>, last array<int>")
    in_order = lambda name: F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("fragment", name))), lambda x: x[name]))
    lacking = F.concat(in_order("extra"), in_order("last"))
    counted = partial.groupBy("center", "member", "n_center", "n_member")
    if percent is None:
        return counted.agg(F.sum("common").alias("common"))
    most = (F.col("n_member") - F.ceil(percent * F.col("n_member") / 100) + 1).cast("int")
    return (
        counted.agg(F.sum("common").alias("common"), lacking.alias("extra"))
        .withColumn("extra", F.slice("extra", F.lit(1), most))
    )


def _with_component(stars: DataFrame, labels: DataFrame) -> DataFrame:
    return stars.join(labels.withColumnRenamed("node", "member"), "member", "left").withColumn("component", F.coalesce("component", "member"))


def open_groups(met: DataFrame, labels: DataFrame) -> DataFrame:
    """``center, member`` of the large groups in which members may still have to be linked.

    Links join components only, so a group that lies in one component is done.
    So is one whose members all met under the same earlier center.
    """
    spread = _with_component(met.where("large"), labels).groupBy("center").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    stars = met.where("large").join(spread.where("low < high"), "center").select("center", "member")
    stars = stage_table(stars.withColumn("first", F.min("center").over(Window.partitionBy("member"))), "open-stars")
    firsts = stars.groupBy("center").agg(F.min("first").alias("low"), F.max("first").alias("high"))
    return stars.join(firsts.where("low < high or low = center"), "center").select("center", "member")


def unlinked_pairs(stars: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """``center, member``: pairs of members of one center, in different components, that may link although the center does not link one of them.

    Of a linked pair, both share enough n-grams with the center, or the pair
    shares one of those in ``extra``. What comes before the first they share, the
    other one lacks, so it stands early in both. That holds for any center the two
    have, so only the first of those is asked.
    """
    centers = F.collect_set("center").over(Window.partitionBy("member"))
    # a written table, as it is read several times below
    named = stage_table(_with_component(stars.withColumn("earlier", F.filter(centers, lambda c: c < F.col("center"))), labels), "named")
    alone = (100 + percent) * F.col("common") < percent * (F.col("n_center") + F.col("n_member"))
    apart = (F.col("x.component") != F.col("y.component")) & ~F.arrays_overlap("x.earlier", "y.earlier")
    pair = [F.greatest("x.member", "y.member").alias("member"), F.least("x.member", "y.member").alias("center")]

    # by counts: first which counts go together, then who has them
    key = ["center", "n_member", "common"]
    x, y = named.where(alone).select(*key).distinct().alias("x"), named.select(*key).distinct().alias("y")
    enough = (100 + percent) * F.least("x.common", "y.common") >= percent * (F.col("x.n_member") + F.col("y.n_member"))
    fit = x.join(y, (F.col("x.center") == F.col("y.center")) & enough).select(*(F.col(f"x.{k}").alias(k) for k in key), F.col("y.n_member").alias("n"), F.col("y.common").alias("c"))
    x = named.where(alone).join(fit, key).alias("x")
    on = (F.col("x.center") == F.col("y.center")) & (F.col("x.n") == F.col("y.n_member")) & (F.col("x.c") == F.col("y.common")) & apart
    counted = x.join(named.alias("y"), on).select(*pair)

    grams = named.select("center", "member", "component", "n_member", "earlier", alone.alias("alone"), F.posexplode("extra").alias("before", "gram"))
    x, y = grams.where("alone").alias("x"), grams.alias("y")
    left = F.least(F.col("x.n_member") - F.col("x.before"), F.col("y.n_member") - F.col("y.before"))
    early = (100 + percent) * left >= percent * (F.col("x.n_member") + F.col("y.n_member"))
    shared = x.join(y, (F.col("x.center") == F.col("y.center")) & (F.col("x.gram") == F.col("y.gram")) & apart & early).select(*pair)
    return counted.union(shared).distinct()


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_copies`` for every document (``doc_id, text``; ids are unique longs).

    Two documents link when their sets of distinct word n-grams have a Jaccard
    similarity of at least ``percent`` / 100. ``component_id`` is the smallest id
    reached by links; ``n_copies`` counts the documents with the same set. A-Z
    count as a-z. A text with fewer than ``n`` words is one n-gram; one without
    words is linked with nothing. Repeated rows change nothing but are returned.
    A row without an id is a group of its own: its ``component_id`` is null, and
    it counts as nobody's copy.
    """
    sizes = stage_table(set_sizes(docs, n), "sizes")
    classes = stage_table(sizes.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "k1", "k2").agg(F.min("doc_id").alias("first"), F.count("*").alias("n_copies")), "classes")
    firsts = stage_table(classes.select(F.col("first").alias("doc_id")), "firsts")
    alone = by_id(docs.select("doc_id", "text"), firsts, "doc_id", "left_semi")
    close = (100 + percent) * F.col("common") >= percent * (F.col("n_center") + F.col("n_member"))
    links = lambda pairs: pairs.where(close).select(F.col("center").alias("a"), F.col("member").alias("b"))

    met = stage_table(shared_fragments(alone, n, percent), "met")
    bins = stage_table(histograms(alone, n), "histograms")
    possible = stage_table(possible_links(alone, met.select("center", "member").distinct(), n, percent, bins), "possible")
    linked = stage_table(links(overlaps(docs, possible, n)), "linked")
    labels = stage_table(components(linked), "labels")
    several = stage_table(open_groups(met, labels), "several")
    lacking = stage_table(overlaps(docs, several, n, percent), "lacking")
    rest = stage_table(possible_links(alone, unlinked_pairs(lacking, labels, percent), n, percent, bins), "rest")
    joined = components(linked.union(links(overlaps(docs, rest, n))))
    remove_stages(docs.sparkSession, [firsts, met, bins, possible, linked, labels, several, lacking, rest])

    named = F.col("doc_id").isNotNull()
    return (
        sizes.join(classes, ["n_shingles", "k1", "k2"], "left")
        .join(joined.withColumnRenamed("node", "first"), "first", "left")
        .select("doc_id", "n_shingles", F.when(named, F.coalesce("component", "first", "doc_id")).alias("component_id"), F.coalesce(F.when(named, F.col("n_copies")), F.lit(1)).alias("n_copies"))
    )


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, similarity 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), 4, 85)
