"""Deduplicate exact and near-duplicate lines using only DataFrame operations.

Identical normalised lines are deduplicated first. The distinct lines are SimHashed and assigned to the pigeonhole
buckets of ``line_buckets``, and candidate pairs are verified with ``line_similarity``. Random collisions grow with
corpus size, so a line is first pruned from buckets that hold no other SimHash close to its own. Only the connected
components are needed, not every edge, so the search skips pairs that are already connected:

1. Compare each line with the *leader* (most frequent line) of each of its buckets. This connects the variants of a
   common line in linear time.
2. Split hot buckets that still span multiple components by their lines' rarest words, and compare against the new
   leaders. Repeat while this substantially reduces bucket size.
3. Compare lines pairwise if they still share a bucket but are in different components. Bucket size is not capped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from moodstream.execution import (
    ScratchTables,
    materialize,
    scratch_tables,
    estimate_size_bytes,
    with_column_once,
)
from moodstream.functions.arrays import bind
from moodstream.llm import line_buckets
from moodstream.llm.components import with_component, connected_components
from moodstream.llm.frames import (
    bloom_semi_join,
    hash_bucket,
    unused_name,
    with_bloom_match,
)
from moodstream.llm.line_similarity import LineSimilarity, coded, has_word, normalise
from moodstream.llm.simhash import HALVES, simhashes
from moodstream.operators.skew import aggregate_for_skew_join
from moodstream.session import settings

SLICE_ROWS = 1024  # per line, splitting a bucket costs about as much as this many SimHash comparisons
MIN_REDUCTION_FACTOR = 8
HOT_BUCKET_SAMPLES = 16  # sampled lines needed to classify a bucket as hot
HASH_EXPANSION_FACTOR = 5  # ratio of shuffle size to stored size; members are shuffled by line, then with SimHashes
MIN_PASS_BYTES = 64 << 20
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
_SIDES = ("one", "other")
_PAIR = ("one_id", "other_id")


def deduplicate_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return every row of ``docs(doc_id, text)`` with duplicate lines removed from ``text``.

    Adds or overwrites ``n_lines`` and ``n_removed_lines``; other columns pass through. Keeps the first occurrence
    in each connected component, ordered by ``doc_id`` and line number, including within a single document.
    Buckets with more than ``slice_rows`` lines are treated as hot, which does not affect the result.

    Lines without a letter or digit are always kept. Null text stays null and has zero lines. Long texts and lines
    are not truncated. Duplicate rows get identical results; different texts with the same id are distinguished and
    ordered by hash. Null ids sort first. A document that loses all its lines becomes empty. Empty input produces
    empty output.
    """
    marked, duplicates_col = _mark_duplicates(docs, similarity, slice_rows)
    return marked.withColumns(
        {
            "text": _remove_lines(col(duplicates_col)),
            "n_lines": coalesce(size(F.split("text", "\n")), lit(0)).cast("long"),
            "n_removed_lines": size(duplicates_col).cast("long"),
        }
    ).drop(duplicates_col)


def drop_repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    min_words: int = 1,
    max_lost_percent: int = 100,
) -> DataFrame:
    """Deduplicate like ``deduplicate_lines``, but add no columns and drop documents with too little text left.

    A document that loses a line is dropped if fewer than ``min_words`` words remain, or if more than
    ``max_lost_percent`` of its bytes were removed, since what remains of such a duplicate is not coherent text.
    """
    marked, duplicates_col = _mark_duplicates(docs, similarity, SLICE_ROWS)
    deduped_col = unused_name(marked.columns, "rest")
    enough_words = col(deduped_col).rlike(rf"\A(?:\s*+\S++){{{min_words}}}+")
    bytes_before, bytes_after = (
        octet_length(name).cast("long") for name in ("text", deduped_col)
    )
    enough_bytes = 100 * (bytes_before - bytes_after) <= max_lost_percent * bytes_before
    deduped = with_column_once(marked, deduped_col, _remove_lines(col(duplicates_col)))
    retained = deduped.filter(
        (size(duplicates_col) == 0) | (enough_bytes & enough_words)
    )
    return retained.withColumn("text", col(deduped_col)).drop(
        duplicates_col, deduped_col
    )


def distinct_lines(docs: DataFrame) -> DataFrame:
    """Return ``line, first, plain, n_words`` per normalised line; ``first`` is its earliest ``document, number``.

    ``line`` is an id that is smaller for more frequent lines. It is stable only after the result is materialized.
    """
    texts = with_column_once(docs.select("doc_id", "text"), "document", _document_key())
    raw_lines = texts.select(
        "document", posexplode(F.split("text", "\n")).alias("number", "raw")
    )
    normalised = with_column_once(raw_lines, "plain", normalise(col("raw"))).filter(
        col("plain") != ""
    )
    deduped = normalised.groupBy("plain").agg(
        F.min(struct("document", "number")).alias("first"), count("*").alias("n")
    )
    line_id = monotonically_increasing_id() - shiftleft(floor(log2("n")), 56)
    return deduped.select(
        line_id.alias("line"),
        "first",
        "plain",
        size(F.split("plain", " ")).alias("n_words"),
    )


def _mark_duplicates(
    docs: DataFrame, similarity: LineSimilarity, slice_rows: int
) -> tuple[DataFrame, str]:
    """Add a column of duplicate line numbers to ``docs`` and return the DataFrame and the column name."""
    with settings(docs.sparkSession, _COMPRESSION_CONF), scratch_tables(
        docs.sparkSession, "line-dedup"
    ) as store:
        clustered = _cluster_lines(
            store(distinct_lines(docs)), similarity, slice_rows, store
        )
        first_occurrences = (
            clustered.groupBy("component")
            .agg(F.min("first").alias("first"))
            .select("first.*")
        )
        retained_lines = materialize(
            first_occurrences.groupBy("document").agg(
                collect_list("number").alias("numbers")
            ),
            "kept-lines",
        )
    key_col = unused_name(docs.columns, "owner")
    line_numbers_col = unused_name(docs.columns, "numbers")
    joined = (
        docs.withColumn(key_col, _document_key())
        .join(retained_lines.toDF(key_col, line_numbers_col), key_col, "left")
        .drop(key_col)
    )
    return (
        with_column_once(
            joined, line_numbers_col, _remaining_lines_with_words(col(line_numbers_col))
        ),
        line_numbers_col,
    )


def _document_key() -> Column:
    """Build a composite key that identifies a document even when ids are null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def _remaining_line_numbers(lines: Column, excluded_indices: Column) -> Column:
    return array_except(
        sequence(lit(0), size(lines) - 1), coalesce(excluded_indices, array())
    )


def _remaining_lines_with_words(excluded_indices: Column) -> Column:
    def find_line_numbers(lines: Column) -> Column:
        return F.filter(
            _remaining_line_numbers(lines, excluded_indices),
            lambda i: has_word(get(lines, i)),
        )

    return bind(F.split(coalesce("text", lit("")), "\n"), find_line_numbers)


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        return array_join(
            transform(
                _remaining_line_numbers(lines, line_numbers), lambda i: get(lines, i)
            ),
            "\n",
        )

    return when(size(line_numbers) == 0, col("text")).otherwise(
        bind(F.split("text", "\n"), join_remaining)
    )


def _cluster_lines(
    lines: DataFrame, similarity: LineSimilarity, slice_rows: int, store: ScratchTables
) -> DataFrame:
    """Cluster the materialized ``distinct_lines`` into ``line, first, component``. Releases the input table."""
    first_occurrences = store(lines.select("line", "first"))
    hashes = store(simhashes(lines))
    hot_buckets = store(_find_hot_buckets(lines, hashes, similarity, slice_rows))
    collisions = store(
        _shared(line_buckets.assign_buckets(lines, hashes, similarity), hot_buckets)
    )
    n_passes = math.ceil(
        HASH_EXPANSION_FACTOR
        * estimate_size_bytes(collisions)
        / max(MIN_PASS_BYTES, 2 * estimate_size_bytes(lines))
    )
    pass_results = [
        store(_filter_members_by_simhash(batch, hashes, similarity))
        for batch in _split_into_passes(collisions, max(1, n_passes))
    ]
    candidates = reduce(
        DataFrame.union,
        pass_results,
        collisions.filter("is_crowded").drop("is_crowded"),
    )
    followers = store(
        _followers(candidates.withColumn("parent_size", lit(float("inf"))))
    )
    store.keep_only(lines, first_occurrences, hashes, followers)
    candidate_pairs = store(
        _filter_pairs_by_simhash(followers.select("line", "leader"), hashes, similarity)
    )
    peer_ids = _explode_pairs(followers.filter("has_peers").select("line", "leader"))
    texts = store(
        bloom_semi_join(
            lines.drop("first"),
            "line",
            peer_ids.union(_explode_pairs(candidate_pairs.select(*_PAIR))),
        )
    )
    search = _BucketSearch(
        texts,
        store(bloom_semi_join(hashes, "line", texts)),
        similarity,
        slice_rows,
        store,
    )
    store.keep_only(
        first_occurrences, followers, candidate_pairs, search.texts, search.hashes
    )

    components = search.connect(candidate_pairs)
    level = 0
    members = search.open_buckets(_rebucket_by_leader(followers, level), components)
    should_split = (col("size") > slice_rows) & (
        col("size") * MIN_REDUCTION_FACTOR <= col("parent_size")
    )
    while not members.filter(should_split).isEmpty():
        followers = store(_followers(search.split(members.filter(should_split))))
        level = level + 1
        components = search.connect(
            search.close(followers.select("line", "leader")), components
        )
        unsplit_members = members.filter(~should_split).select(
            "bucket", "line", "parent_size"
        )
        members = search.open_buckets(
            unsplit_members.union(_rebucket_by_leader(followers, level)), components
        )
    components = search.connect(
        search.close(search.remaining_pairs(members)), components
    )
    return with_component(first_occurrences, "line", components, "component")


def _explode_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array(*pairs.columns)).alias("line"))


def _join_pair_attribute(
    pairs: DataFrame, attributes: DataFrame, name: str
) -> DataFrame:
    """Join column ``name`` from ``attributes`` onto both sides of each pair, as ``one_<name>`` and ``other_<name>``."""
    for key, side in zip(_PAIR, _SIDES):
        pairs = pairs.join(
            attributes.select("line", name).toDF(key, f"{side}_{name}"), key
        )
    return pairs


def _filter_pairs_by_simhash(
    pairs: DataFrame, hashes: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the distinct line id pairs within the Hamming distance threshold, with their SimHashes."""
    hashed = _join_pair_attribute(pairs.toDF(*_PAIR), hashes, "simhash")
    return hashed.filter(
        similarity.are_close(col("one_simhash"), col("other_simhash"))
    ).distinct()


def _find_hot_buckets(
    lines: DataFrame, hashes: DataFrame, similarity: LineSimilarity, slice_rows: int
) -> DataFrame:
    """Estimate from a sample which buckets exceed ``slice_rows`` lines. This only affects the search strategy."""
    sampling_factor = max(1, slice_rows // HOT_BUCKET_SAMPLES)
    is_sampled = hash_bucket(sampling_factor, "line") == 0
    sample_counts = (
        line_buckets.assign_buckets(
            lines.filter(is_sampled), hashes.filter(is_sampled), similarity
        )
        .groupBy("bucket")
        .count()
    )
    return sample_counts.filter(col("count") * sampling_factor > slice_rows).select(
        "bucket"
    )


def _shared(buckets: DataFrame, hot_buckets: DataFrame) -> DataFrame:
    """Return ``bucket, line, is_crowded``, dropping singleton buckets, which are the majority.

    All keys are generated and shuffled once, and the self-join reuses that shuffle. Hot buckets are salted in the
    key's unused bits to spread them across tasks.
    """
    marked = with_bloom_match(buckets, "bucket", hot_buckets, "is_crowded")
    key_bits = line_buckets.KEY_BITS
    salt = when(
        col("is_crowded"), shiftleft(xxhash64("line").bitwiseOR(1), key_bits)
    ).otherwise(0)
    salted = marked.select(
        coalesce(col("bucket").bitwiseOR(salt), lit(0)).alias("slot"), "line"
    )
    salted_key = col("own.slot")
    is_hot = shiftright(salted_key, key_bits) != 0
    join_condition = (salted_key == col("peer.slot")) & (
        is_hot | (col("own.line") != col("peer.line"))
    )
    matched = salted.alias("own").join(
        salted.alias("peer").hint("merge"), join_condition, "left_semi"
    )
    return matched.select(
        salted_key.bitwiseAND((1 << key_bits) - 1).alias("bucket"),
        "line",
        is_hot.alias("is_crowded"),
    )


def _split_into_passes(collisions: DataFrame, n_passes: int) -> list[DataFrame]:
    """Split the non-hot buckets into batches that can be shuffled sequentially to limit peak disk usage."""
    members = collisions.filter(~col("is_crowded")).drop("is_crowded")
    pass_id = hash_bucket(n_passes, "bucket")
    return [members.filter(pass_id == i) for i in range(n_passes)]


def _filter_members_by_simhash(
    members: DataFrame, hashes: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Keep the ``members(bucket, line)`` within the Hamming distance threshold of another line in their bucket."""
    hashed = members.join(hashes.hint("shuffle_hash"), "line").select(
        "bucket", "line", "simhash.*"
    )
    left = hashed.alias("own")
    right = hashed.alias("peer").hint("merge")
    left_hash, right_hash = (
        struct(*(col(f"{side}.{half}") for half in HALVES)) for side in ("own", "peer")
    )
    join_condition = (col("own.bucket") == col("peer.bucket")) & (
        col("own.line") != col("peer.line")
    )
    return left.join(
        right, join_condition & similarity.are_close(left_hash, right_hash), "left_semi"
    ).select("bucket", "line")


def _followers(members: DataFrame) -> DataFrame:
    """Pair each ``line`` with the ``leader`` of each of its buckets; ``has_peers`` flags buckets of over two lines."""
    leaders = aggregate_for_skew_join(
        members, "bucket", F.min("line").alias("leader"), count("*").alias("size")
    )
    followers = members.join(leaders.filter(col("size") > 1), "bucket").filter(
        col("line") != col("leader")
    )
    pairs = followers.groupBy(
        "line",
        "leader",
        line_buckets.is_character_bucket(col("bucket")).alias("by_characters"),
    )
    return pairs.agg(
        (F.max("size") > 2).alias("has_peers"),
        F.max("parent_size").alias("parent_size"),
    )


def _rebucket_by_leader(followers: DataFrame, level: int) -> DataFrame:
    """Merge buckets that share a leader, such as those of one passage, and return ``bucket, line, parent_size``."""
    bucket_key = line_buckets.tag_bucket_key(
        xxhash64("leader", lit(level)), col("by_characters")
    ).alias("bucket")
    peers = followers.filter("has_peers")
    members = peers.select(
        bucket_key, explode(array("line", "leader")).alias("line"), "parent_size"
    )
    return members.groupBy("bucket", "line").agg(
        F.max("parent_size").alias("parent_size")
    )


@dataclass(frozen=True)
class _BucketSearch:
    """Similarity search within buckets, over ``texts(line, plain, n_words)`` and ``hashes(line, simhash)``."""

    texts: DataFrame
    hashes: DataFrame
    similarity: LineSimilarity
    slice_rows: int
    store: ScratchTables

    def close(self, pairs: DataFrame) -> DataFrame:
        return self.store(_filter_pairs_by_simhash(pairs, self.hashes, self.similarity))

    def connect(
        self, candidate_pairs: DataFrame, known: DataFrame | None = None
    ) -> DataFrame:
        """Verify ``candidate_pairs`` and merge the resulting edges into the ``known`` components."""
        enriched = _join_pair_attribute(
            candidate_pairs,
            bloom_semi_join(
                self.texts, "line", _explode_pairs(candidate_pairs.select(*_PAIR))
            ),
            "plain",
        )
        for side in _SIDES:
            text = col(f"{side}_plain")
            simhash = col(f"{side}_simhash")
            features = struct(
                text.alias("plain"),
                coded(text).alias("coded"),
                simhash.alias("simhash"),
            )
            enriched = with_column_once(enriched, side, features)
        edges = self.store(
            enriched.filter(self.similarity.are_linked(*map(col, _SIDES))).select(
                *_PAIR
            )
        )
        if known is None:
            return connected_components(edges, self.store)
        return (
            known
            if edges.isEmpty()
            else connected_components(known.union(edges), self.store)
        )

    def open_buckets(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return the ``members`` of buckets that span multiple components, labelled with their ``component``.

        Also adds each bucket's ``size``, its largest component as ``main``, and its maximum ``parent_size``.
        """
        labelled = with_component(members, "line", components, "component")
        parent_size = F.max("parent_size")
        component_sizes = labelled.groupBy("bucket", "component").agg(
            count("*").alias("n"), parent_size.alias("parent_size")
        )
        bucket_stats = aggregate_for_skew_join(
            component_sizes,
            "bucket",
            (count("*") > 1).alias("is_open"),
            F.sum("n").alias("size"),
            F.max(struct("n", "component")).component.alias("main"),
            parent_size.alias("parent_size"),
        )
        return self.store(
            labelled.drop("parent_size").join(
                bucket_stats.filter("is_open").drop("is_open"), "bucket"
            )
        )

    def split(self, hot_members: DataFrame) -> DataFrame:
        enriched = hot_members.join(
            bloom_semi_join(self.texts, "line", hot_members), "line"
        )
        return self.store(line_buckets.split(enriched, self.similarity))

    def remaining_pairs(self, members: DataFrame) -> DataFrame:
        """Return cross-component pairs that pass the SimHash and length filters. Buckets are salted into slices."""
        n_slices = ceil(col("size") / self.slice_rows).cast("int")
        hashed = members.join(self.texts.drop("plain"), "line").join(
            self.hashes, "line"
        )
        non_main_members = hashed.filter(col("component") != col("main")).select(
            "bucket",
            explode(sequence(lit(0), n_slices - 1)).alias("slice"),
            struct("line", "n_words", "simhash", "component").alias("outsider"),
        )
        pairs = hashed.withColumn(
            "slice", hash_bucket(n_slices, "bucket", "line")
        ).join(non_main_members, ["bucket", "slice"])
        other = col("outsider")
        component = col("component")
        n_words = col("n_words")
        is_canonical_order = (component == col("main")) | (component < other.component)
        hashes_close = self.similarity.are_close(col("simhash"), other.simhash)
        lengths_close = F.abs(n_words - other.n_words) <= self.similarity.word_edits(
            greatest(n_words, other.n_words)
        )
        is_candidate = (
            is_canonical_order
            & hashes_close
            & (lengths_close | line_buckets.is_character_bucket(col("bucket")))
        )
        return pairs.filter(is_candidate).select("line", other.line)
