"""Near-duplicate detection using MinHash LSH, sequential Bayesian candidate pruning and exact verification.

Identical texts are first deduplicated into one *node*, and nodes that match in a band share a *bucket*. Candidate pairs
are never shuffled. Each bucket is split into *tiles* of bounded size, signatures are compared within each tile, and
texts are fetched for exact comparison only for the pairs that pass.

In a small bucket every pair is screened. A large bucket, such as a cluster of thousands of near-duplicates, takes two
passes. The first compares each member with the bucket's most central member only, which connects a cluster in linear
time. The second compares members outside the bucket's largest component with all members, so no edge is missed.

Boilerplate shared by many unrelated documents would leave nearly all of them outside the largest component. Such
buckets go through an exact prefix filter between the two passes. It regroups their members by rare shingles, and only
the members it can neither link nor rule out reach the second pass.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from chaintally.llm import minhash
from chaintally.llm.frames import map_text_chunks, unique_column_name, valid_utf8_text
from chaintally.llm.minhash import ANY_BAND, BAND_BYTES, SimilarityConfig
from chaintally.llm.prefix_filter import prefix_buckets
from chaintally.operators.components import connected_components
from chaintally.operators.joins import lookup_join
from chaintally.operators.key_filter import KeyFilter
from chaintally.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metric,
    materialize_result,
)

# Maximum bucket size for which all pairs are screened in a single pass.
MAX_SMALL_BUCKET_SIZE = 8
# A tile is a pair of blocks. These are the approximate limits on text bytes and members per block.
BLOCK_BYTES = 1 << 20
BLOCK_MEMBERS = 1024
# A few leaders are cheap to replicate, so they are paired with narrower blocks, down to about this many members.
NARROW_BLOCK_MEMBERS = 64
# Buckets with more members than this outside their largest component are prefix-filtered, which shuffles shingles.
MAX_OUTLIERS = 4096


def find_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
    most_outsiders: int = MAX_OUTLIERS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and whether it is ``kept`` on deduplication.

    Texts are split on ASCII whitespace with A-Z lowercased, and a text with too few words forms a single shingle. Each
    connected component is identified by its smallest document id. ``block_bytes`` and ``most_outsiders`` affect only
    the execution plan.

    A null text or one without words has no shingles and no edges. Rows with the same id count as one document, linked
    through any of their texts. A row with a null id has no edges, gets a null component, and is kept.
    """
    sketch_col = map_text_chunks(
        partial(minhash.sketch, likeness=likeness), "n_shingles long, signature binary"
    )
    docs = docs.select(col("doc_id").cast("long"), "text")
    sketches = docs.select(
        "doc_id",
        _fingerprint(),
        octet_length("text").alias("bytes"),
        sketch_col.alias("sketch"),
    )
    sketches = materialize(
        sketches.select("doc_id", "fingerprint", "bytes", "sketch.*")
    )

    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    nodes = valid_sketches.groupBy("fingerprint", "bytes", "signature").agg(
        F.min("doc_id").alias("doc_id"), (count("*") > 1).alias("copied")
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
    canonical_ids = nodes.filter("copied").select(
        "fingerprint", col("doc_id").alias("dst")
    )
    exact_edges = lookup_join(
        valid_sketches.select("fingerprint", col("doc_id").alias("src")),
        canonical_ids,
        "fingerprint",
    )

    with _EdgeSearch(docs, nodes, likeness, block_bytes, most_outsiders) as search:
        components = connected_components(
            search.links().union(exact_edges.select("src", "dst"))
        )
    drop_materialized(nodes)

    with_components = lookup_join(
        sketches.select("doc_id", "n_shingles"),
        components.toDF("doc_id", "component_id"),
        "doc_id",
        "left",
    )
    component_id = coalesce("component_id", "doc_id")
    is_canonical = component_id.eqNullSafe(col("doc_id")).alias("kept")
    return with_components.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unmodified row per component of :func:`find_near_duplicates`, plus all rows with a null id.

    If several rows share the kept id, the one whose text sorts first is retained. A Bloom filter lets most rows skip
    the shuffle.
    """
    assignments = find_near_duplicates(docs, likeness).filter("doc_id IS NOT NULL")
    affected_ids = materialize(
        assignments.groupBy("doc_id", "kept")
        .count()
        .filter("count > 1 OR NOT kept")
        .drop("count")
    )
    key_filter = KeyFilter(affected_ids, "doc_id")

    rank_col = unique_column_name()
    window = Window.partitionBy("doc_id").orderBy(
        "text", xxhash64(to_json(struct("*")))
    )
    deduped = (
        key_filter.possible(docs)
        .withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )
    duplicate_ids = affected_ids.filter("NOT kept")
    return key_filter.excluded(docs).union(
        deduped.join(
            duplicate_ids, deduped["doc_id"] == duplicate_ids["doc_id"], "left_anti"
        )
    )


def _fingerprint() -> Column:
    return unhex(substring(sha2("text", 256), 1, 32)).alias("fingerprint")


class _EdgeSearch:
    """Finds near-duplicate edges between nodes. Its scratch tables are dropped when the ``with`` block exits."""

    def __init__(
        self,
        docs: DataFrame,
        nodes: DataFrame,
        likeness: SimilarityConfig,
        block_bytes: int,
        most_outsiders: int,
    ):
        self._docs = docs
        self._nodes = nodes
        self._likeness = likeness
        self._block_bytes = block_bytes
        self._most_outsiders = most_outsiders
        self._stored: list[DataFrame] = []

    def __enter__(self):
        return self

    def __exit__(self, *exc_info) -> None:
        drop_materialized(*self._stored)

    def links(self) -> DataFrame:
        """Return ``src, dst`` document id edges that yield the same components as all near-duplicate node pairs."""
        members, max_bucket_size = materialize_with_metric(
            self._members(), F.max("size")
        )
        self._stored.append(members)
        texts = self._texts_of(members)
        members = members.withColumn("component", col("doc_id"))
        if (max_bucket_size or 0) <= MAX_SMALL_BUCKET_SIZE:
            return self._verify([_small_bucket_tiles(members)], texts)

        stars = self._stars(
            _filter_large_buckets(members),
            centrality=F.sum("size").over(Window.partitionBy("node")),
        )
        components = self._store(
            connected_components(
                self._verify([_small_bucket_tiles(members), self._tiles(stars)], texts)
            )
        )
        unresolved = self._outsiders_lead(_filter_large_buckets(members), components)
        needs_prefix_filter = col("outsiders") > self._most_outsiders
        if not unresolved.filter(needs_prefix_filter).isEmpty():
            components, remaining = self._sift(
                unresolved.filter(needs_prefix_filter), components, texts
            )
            unresolved = self._outsiders_lead(
                unresolved.filter(~needs_prefix_filter).unionByName(remaining),
                components,
            )
        return components.toDF("src", "dst").union(
            self._verify([self._tiles(unresolved)], texts)
        )

    def _members(self) -> DataFrame:
        """Return the members of every bucket with more than one node, along with the bucket's ``size``."""
        band_keys = [
            xxhash64(
                lit(band), substring("signature", band * BAND_BYTES + 1, BAND_BYTES)
            )
            for band in range(self._likeness.bands)
        ]
        bucketed = self._nodes.select(
            "node",
            "doc_id",
            "bytes",
            posexplode(array(*band_keys)).alias("band", "bucket"),
        )
        shared_buckets = self._store(
            bucketed.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
        )
        return lookup_join(
            KeyFilter(shared_buckets, "bucket").possible(bucketed),
            shared_buckets,
            "bucket",
        )

    def _texts_of(self, members: DataFrame) -> DataFrame:
        member_ids = self._store(members.select("doc_id").distinct())
        candidates = KeyFilter(member_ids, "doc_id").possible(self._docs)
        texts = lookup_join(candidates, member_ids, "doc_id", "left_semi").select(
            _fingerprint(), valid_utf8_text().alias("text")
        )
        return self._store(texts.distinct())

    def _stars(self, large_buckets: DataFrame, centrality: Column) -> DataFrame:
        """Regroup large buckets into star graphs led by their most central members. Many buckets share a centre."""
        scored = large_buckets.withColumn("centrality", centrality)
        centres = scored.groupBy("bucket").agg(
            max_by("node", struct("centrality", "node")).alias("centre")
        )
        stars = lookup_join(large_buckets, self._store(centres), "bucket").withColumn(
            "bucket", col("centre")
        )
        stars = stars.select("bucket", "node", "component", "bytes").distinct()
        return self._store(
            stars.withColumns(
                {"band": lit(ANY_BAND), "leads": col("node") == col("bucket")}
            )
        )

    def _outsiders_lead(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return buckets that span several ``components``, setting ``leads`` for members outside the largest one."""
        members = members.drop("component", "largest", "outsiders", "leads")
        with_components = lookup_join(
            members, components.toDF("doc_id", "component"), "doc_id", "left"
        )
        with_components = self._store(
            with_components.withColumn("component", coalesce("component", "doc_id"))
        )
        component_sizes = with_components.groupBy("bucket", "component").count()
        largest = max_by("component", struct("count", "component")).alias("largest")
        outlier_count = (F.sum("count") - F.max("count")).alias("outsiders")
        mixed_buckets = self._store(
            component_sizes.groupBy("bucket")
            .agg(largest, outlier_count)
            .filter("outsiders > 0")
        )
        return self._store(
            lookup_join(with_components, mixed_buckets, "bucket").withColumn(
                "leads", col("component") != col("largest")
            )
        )

    def _sift(
        self, members: DataFrame, components: DataFrame, texts: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Prefix-filter on rare shingles, returning the updated components and the members that may have more edges."""
        nodes = self._nodes.join(members.select("node"), "node", "left_semi").join(
            texts, "fingerprint"
        )
        hashes = map_text_chunks(
            partial(minhash.shingle_hashes, likeness=self._likeness),
            "items array<long>",
        )
        shingle_sets = nodes.select("node", hashes["items"].alias("items"))
        self._stored.append(
            buckets := materialize_result(
                partial(prefix_buckets, shingle_sets, self._likeness.percent)
            )
        )
        regrouped = buckets.join(
            self._nodes.select("node", "doc_id", "bytes", lit(ANY_BAND).alias("band")),
            "node",
        )
        regrouped = self._outsiders_lead(regrouped, components)

        stars = self._stars(_filter_large_buckets(regrouped), centrality=-col("rarer"))
        edges = self._verify(
            [_small_bucket_tiles(regrouped), self._tiles(stars)], texts
        )
        components = self._store(
            connected_components(components.toDF("src", "dst").union(edges))
        )
        unresolved = (
            self._outsiders_lead(_filter_large_buckets(regrouped), components)
            .select("node")
            .distinct()
        )
        return components, members.join(unresolved, "node", "left_semi")

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Split materialized buckets so that each leader is paired with every other member in exactly one tile."""
        block_fraction = greatest(
            least(col("bytes") / self._block_bytes, lit(1.0)), lit(1 / BLOCK_MEMBERS)
        )
        narrow_blocks = count("*") / greatest(
            count_if("leads"), lit(NARROW_BLOCK_MEMBERS)
        )
        grid_shapes = members.groupBy("bucket").agg(
            ceil(F.sum(when(col("leads"), block_fraction))).alias("rows"),
            ceil(greatest(F.sum(block_fraction), narrow_blocks)).alias("columns"),
        )
        node_row, node_column = (
            pmod(xxhash64("node", lit(axis)), col(axis)) for axis in ("rows", "columns")
        )

        def make_cell(row: Column, column: Column) -> Column:
            return struct(row.alias("row"), column.alias("column"))

        column_cells = transform(
            sequence(lit(0), col("rows") - 1), lambda row: make_cell(row, node_column)
        )
        row_cells = transform(
            sequence(lit(0), col("columns") - 1),
            lambda column: make_cell(node_row, column),
        )
        cells = when(col("leads"), array_union(column_cells, row_cells)).otherwise(
            column_cells
        )
        replicated = lookup_join(
            members, self._store(grid_shapes), "bucket"
        ).withColumn("cell", explode(cells))
        return replicated.withColumns(
            {
                "tile": xxhash64("bucket", "cell"),
                "left": col("leads") & (col("cell.row") == node_row),
                "right": col("cell.column") == node_column,
            }
        )

    def _verify(self, tile_dfs: list[DataFrame], texts: DataFrame) -> DataFrame:
        columns = ["tile", "band", "node", "component", "leads", "left", "right"]
        tiles = reduce(DataFrame.union, (df.select(columns) for df in tile_dfs))
        with_signatures = tiles.join(
            self._nodes.select("node", "doc_id", "fingerprint", "signature"), "node"
        )
        schema = "tile long, node long, doc_id long, fingerprint binary, partners array<long>"
        candidates = _repartition_by_tile(with_signatures).mapInArrow(
            partial(minhash.screen, likeness=self._likeness), schema
        )
        with_texts = _repartition_by_tile(
            candidates.join(texts, "fingerprint").drop("fingerprint")
        )
        edges = with_texts.mapInArrow(
            partial(minhash.confirm, likeness=self._likeness), "src long, dst long"
        )
        return self._store(edges)

    def _store(self, df: DataFrame) -> DataFrame:
        self._stored.append(materialize(df))
        return self._stored[-1]


def _filter_large_buckets(members: DataFrame) -> DataFrame:
    return members.filter(col("size") > MAX_SMALL_BUCKET_SIZE)


def _small_bucket_tiles(members: DataFrame) -> DataFrame:
    """Assign each small bucket to a single tile, in which all pairs of members are compared."""
    role_flags = dict.fromkeys(("leads", "left", "right"), lit(True))
    return members.filter(col("size") <= MAX_SMALL_BUCKET_SIZE).withColumns(
        {"tile": col("bucket"), **role_flags}
    )


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile")
