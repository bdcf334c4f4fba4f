"""Per-partition Arrow functions that compute each node's candidate communities in a Louvain sweep.

A partition holds the edges ``src, dst, dst_part, weight`` of its nodes, plus one self-loop per node weighted by its
degree. Rows are shuffled as compressed Arrow IPC payloads (``parcel``), since Spark's rows are several times as large.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so that the executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MESSAGE_SCHEMA = "part int, parcel binary"
CANDIDATES_SCHEMA = (
    "node long, degree long, community long, volume long, "
    "options array<struct<community: long, volume: long, weight: long>>"
)
ROWS_PER_BATCH = 500_000


def parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer rows and serialize them into messages grouped by target partition (``part``)."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= ROWS_PER_BATCH:
            yield from _serialize_messages(pa.Table.from_batches(buffer)).to_batches()
            buffer, num_rows = [], 0
    if num_rows:
        yield from _serialize_messages(pa.Table.from_batches(buffer)).to_batches()


def announcements(stored: pa.Table, received: pa.Table) -> pa.Table:
    """Emit each node's community and its volume once per partition that holds the node or one of its neighbours.

    ``received`` encodes a ``node, community`` row per node and a ``community, volume`` row per community.
    """
    edges = _deserialize_messages(stored)
    states = _deserialize_messages(received)
    members, volumes = (
        states.filter(pc.is_valid(states[name])) for name in ("node", "volume")
    )
    routes = pa.table({"part": edges["dst_part"], "node": edges["src"]})
    routes = routes.group_by(["part", "node"], use_threads=False).aggregate([])
    community = _take_by_key(routes["node"], members, "node")["community"]
    volume = _take_by_key(community, volumes, "community")["volume"]
    return _serialize_messages(
        routes.append_column("community", community)
        .append_column("volume", volume)
        .sort_by("community")
    )


def options(stored: pa.Table, announced: pa.Table) -> pa.Table:
    """Return each node with its ``options``: its own and its neighbours' communities, with its edge weight to each."""
    edges = _deserialize_messages(stored)
    states = _deserialize_messages(announced)
    is_self_loop = pc.equal(edges["src"], edges["dst"])
    dst_states = _take_by_key(edges["dst"], states, "node").append_column(
        "src", edges["src"]
    )
    dst_states = dst_states.append_column(
        "weight", pc.if_else(is_self_loop, 0, edges["weight"])
    )
    weights = dst_states.group_by(
        ["src", "community", "volume"], use_threads=False
    ).aggregate([("weight", "sum")])
    weights = weights.rename_columns({"weight_sum": "weight"}).sort_by("src")

    self_loops = edges.filter(is_self_loop).sort_by("src")
    offsets = np.append(
        np.searchsorted(weights["src"].to_numpy(), self_loops["src"].to_numpy()),
        len(weights),
    )
    candidates = (
        weights.select(["community", "volume", "weight"])
        .to_struct_array()
        .combine_chunks()
    )
    nodes = _take_by_key(self_loops["src"], states, "node").add_column(
        1, "degree", self_loops["weight"]
    )
    return nodes.append_column(
        "options", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), candidates)
    )


def _take_by_key(keys: pa.ChunkedArray, table: pa.Table, key: str) -> pa.Table:
    return table.take(pc.index_in(keys, value_set=table[key]))


def _serialize_messages(table: pa.Table) -> pa.Table:
    table = table.sort_by("part").combine_chunks()
    partition_ids, starts, sizes = np.unique(
        table["part"].to_numpy(), return_index=True, return_counts=True
    )
    data, payloads = table.drop_columns("part"), []
    write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for start, size in zip(starts, sizes):
        with pa.ipc.new_stream(
            sink := pa.BufferOutputStream(), data.schema, options=write_options
        ) as writer:
            writer.write_table(data.slice(start, size))
        payloads.append(sink.getvalue().to_pybytes())
    return pa.table(
        {
            "part": pa.array(partition_ids, pa.int32()),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_messages(messages: pa.Table) -> pa.Table:
    return pa.concat_tables(
        pa.ipc.open_stream(payload.as_py()).read_all() for payload in messages["parcel"]
    )
