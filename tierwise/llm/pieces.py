"""SentencePiece encoding over deduplicated chunks, and decoding.

If no piece can cross a whitespace marker, a text's token ids are the concatenated ids of its
marker-prefixed words, so each distinct word in the corpus only needs to be segmented once:

1. A task normalises a block of texts, splits it into chunks and dictionary-encodes them. The
   block's *index* stores the dictionary code of the chunk at each position.
2. The distinct chunks of all blocks are hash-partitioned into buckets. Each bucket segments a chunk
   once and sends a response to every block that requested it.
3. The responses are joined to the block index, and the token ids are looked up for each position.

Each row is a packet of many chunks, because one row per word would shuffle several times the corpus
size. Even the most frequent word is shuffled only once per block, and its bucket is never fully
loaded into memory.
"""

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from tierwise.llm.arrays import balanced_slices, find_runs
from tierwise.llm.batches import (
    Batches,
    split_batches_by_bytes,
    limit_arrow_batches,
    get_bytes_and_offsets,
)
from tierwise.llm.frames import quoted_col
from tierwise.llm.vocabularies import SPACE_MARKER, text_pieces
from tierwise.llm.words import WordSpans

# A packet with a negative ``to`` is a request to a bucket and carries ``chunks``. Any other packet
# is a block index, with the block's row ids in ``docs`` and three compressed arrays in ``numbers``.
_PACKET = pa.schema(
    {
        "to": pa.int64(),
        "block": pa.int64(),
        "chunks": pa.binary(),
        "docs": pa.list_(pa.int64()),
        "numbers": pa.list_(pa.binary()),
    }
)
_ANSWERS = "to bigint, bucket bigint, ids binary"
_SLICE_BYTES = 2**19
# Terminator for each chunk in a packet. This byte never occurs in valid UTF-8.
_END = 0xFF

# Appending this protobuf record to a model overrides its normaliser (field 3), disabling the
# character map (2), the dummy prefix (3) and whitespace trimming (4).
_NO_NORMALIZER = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])


def encode(
    docs: DataFrame,
    model_path: str | Path,
    *,
    decode_too: bool = False,
    block_bytes: int = 2**23,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and the token ``ids`` of its full text, without BOS or EOS tokens.

    ``decode_too`` adds the same column as ``decode`` without sending the ids to Python again.
    Models with pieces that cross word boundaries are rejected. Null and empty texts produce no
    tokens, and invalid UTF-8 is replaced with U+FFFD. Every row is encoded, including those with
    null or duplicate ids. Other columns are ignored.
    """
    spark = docs.sparkSession
    model_bytes = Path(model_path).read_bytes()
    limit_arrow_batches(spark)
    model, segmenter = (
        spark.sparkContext.broadcast(SentencePieceProcessor(model_proto=proto))
        for proto in (model_bytes, model_bytes + _NO_NORMALIZER)
    )
    boundary_table = build_boundary_table(model.value)
    text = F.make_valid_utf8(quoted_col(text_column))
    texts = docs.select(
        quoted_col(id_column).cast("bigint").alias("id"), text.alias("text")
    )
    # Size the buckets so that each receives about half as many chunks as a block has distinct ones.
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
    num_buckets = math.ceil(2 * (total_bytes or 1) / block_bytes)
    output_schema = pa.schema({"id": pa.int64(), "ids": pa.list_(pa.int32())})
    if decode_too:
        output_schema = output_schema.append(pa.field("decoded", pa.string()))

    def split_partition(batches: Batches) -> Batches:
        first_block = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(
            split_batches_by_bytes(batches, "text", block_bytes), first_block
        ):
            yield from _split_block(
                block, batch, model.value, boundary_table, num_buckets
            )

    def segment_bucket(bucket: Batches) -> Batches:
        return _segment_bucket(bucket, segmenter.value)

    def assemble_block(block_index: pa.Table, responses: pa.Table) -> pa.Table:
        encoded = _assemble_token_ids(block_index, responses, model.value.vocab_size())
        if decode_too:
            encoded = (
                b.append_column("decoded", _decode(b["ids"], model.value))
                for b in encoded
            )
        return pa.Table.from_batches(encoded, output_schema)

    # Sorting keeps the blocks deterministic across task retries. Requests and block indexes share
    # one exchange, so the texts are split only once; each of its two readers skips the other's packets.
    sorted_texts = texts.sortWithinPartitions("id", "text")
    packets = (
        sorted_texts.mapInArrow(split_partition, from_arrow_schema(_PACKET))
        .repartition("to")
        .groupBy("to")
    )
    responses = packets.applyInArrow(segment_bucket, _ANSWERS)
    cogrouped = packets.cogroup(responses.groupBy("to"))
    encoded = cogrouped.applyInArrow(assemble_block, from_arrow_schema(output_schema))
    return encoded.withColumnRenamed("id", id_column)


def decode(
    encoded: DataFrame, model_path: str | Path, *, ids_column: str = "ids"
) -> DataFrame:
    """Decode each row's token ids into ``decoded``. Null and empty lists decode to an empty string."""
    limit_arrow_batches(encoded.sparkSession)
    model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, broadcast_model.value)

    return encoded.withColumn("decoded", decode_udf(quoted_col(ids_column)))


def build_boundary_table(model: SentencePieceProcessor) -> np.ndarray:
    """Build a lookup table of the byte pairs that have a chunk boundary between them.

    The table applies to normalised text with whitespace markers replaced by spaces. A chunk starts
    at each run of markers. For models with byte fallback, line breaks and punctuation are also split
    from a word wherever no piece contains the byte pair, which leaves far fewer distinct chunks.
    Without byte fallback, adjacent unknown characters would have to stay in the same chunk.
    """
    pair_in_piece = np.zeros((256, 256), bool)
    for piece in map(str.encode, text_pieces(model)):
        pair_in_piece[list(piece[:-1]), list(piece[1:])] = True
    is_marker = np.arange(256) == ord(" ")
    if pair_in_piece[~is_marker, ord(" ")].any():
        raise ValueError("this model has pieces that cross whitespace markers")
    is_boundary = ~is_marker[:, None] & is_marker
    if model.is_byte(model.piece_to_id("<0x00>")):
        is_symbol = ~is_marker & [
            byte < 128 and not chr(byte).isalnum() for byte in range(256)
        ]
        is_boundary |= (is_symbol[:, None] | is_symbol) & ~pair_in_piece
    return is_boundary


def _split_into_chunks(
    texts: pa.Array, model: SentencePieceProcessor, boundary_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Normalise and split texts, returning all chunks in order and the chunk count per text."""
    normalized = [
        model.normalize(text or "").replace(SPACE_MARKER, " ")
        for text in texts.to_pylist()
    ]
    data, text_offsets = get_bytes_and_offsets(pa.array(normalized, pa.string()))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_table.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return _build_string_array(np.diff(chunk_offsets), data), np.diff(
        np.searchsorted(chunk_offsets, text_offsets)
    )


def _split_block(
    block: int,
    batch: pa.RecordBatch,
    model: SentencePieceProcessor,
    boundary_table: np.ndarray,
    num_buckets: int,
) -> Batches:
    """Yield a block's request packets for the buckets, followed by its block index."""
    chunked_slices = (
        _split_into_chunks(sub_batch["text"], model, boundary_table)
        for sub_batch in split_batches_by_bytes([batch], "text", _SLICE_BYTES)
    )
    chunks, chunk_counts = zip(*chunked_slices)
    dict_encoded = pa.concat_arrays(chunks).dictionary_encode()
    codes = dict_encoded.indices.to_numpy()
    # Assign the smallest codes to the most frequent chunks so that the block index compresses well.
    frequency_order = np.argsort(-np.bincount(codes), kind="stable")
    codes = np.argsort(frequency_order).astype(np.int32)[codes]
    distinct_chunks = dict_encoded.dictionary.take(frequency_order)

    data, offsets = get_bytes_and_offsets(distinct_chunks)
    hashes = WordSpans(
        data, offsets[:-1], np.diff(offsets), np.array([len(distinct_chunks)])
    ).hashes()
    bucket_ids = (hashes % num_buckets).astype(np.int64)
    bucket_order = np.argsort(bucket_ids, kind="stable")
    packet_starts, _ = find_runs(bucket_ids[bucket_order])
    requests = _encode_packets(
        *get_bytes_and_offsets(distinct_chunks.take(bucket_order)), packet_starts, _END
    )
    null_columns = [
        pa.nulls(len(packet_starts), _PACKET.field(name).type)
        for name in ("docs", "numbers")
    ]
    yield pa.record_batch(
        [
            ~bucket_ids[bucket_order[packet_starts]],
            np.full(len(packet_starts), block),
            requests,
            *null_columns,
        ],
        schema=_PACKET,
    )
    compressed = [
        _compress_ints(np.concatenate(chunk_counts)),
        _compress_ints(codes),
        _compress_ints(bucket_ids),
    ]
    block_index = {"to": block, "docs": batch["id"].to_pylist(), "numbers": compressed}
    yield pa.RecordBatch.from_pylist([block_index], _PACKET)


def _segment_bucket(bucket: Batches, model: SentencePieceProcessor) -> Batches:
    """Segment each distinct chunk in a bucket once and yield a response per request packet.

    Each response preserves the chunk order of its request. Packets are streamed, so only the cache
    of distinct chunks stays in memory.
    """
    cached_chunks = pa.array([], pa.string())
    cached_ids = pa.array([], pa.list_(pa.int32()))
    terminator = model.vocab_size()
    for batch in bucket:
        requests = batch.filter(pc.is_valid(batch["chunks"]))
        if not len(requests):
            continue
        data, offsets, packet_starts = _decode_packets(requests["chunks"], _END)
        chunks = _build_string_array(np.diff(offsets), data)
        dict_encoded = pa.concat_arrays([cached_chunks, chunks]).dictionary_encode()
        if new_chunks := dict_encoded.dictionary[len(cached_chunks) :].to_pylist():
            new_ids = pa.array(model.encode(new_chunks, num_threads=1), cached_ids.type)
            cached_ids = pa.concat_arrays([cached_ids, new_ids])
        token_ids = cached_ids.take(dict_encoded.indices[len(cached_chunks) :])
        cached_chunks = dict_encoded.dictionary
        responses = _encode_packets(
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy(),
            packet_starts,
            terminator,
        )
        yield pa.record_batch(
            {
                "to": requests["block"],
                "bucket": ~requests["to"].to_numpy(),
                "ids": responses,
            }
        )


def _assemble_token_ids(
    block_index: pa.Table, responses: pa.Table, vocab_size: int
) -> Batches:
    """Assemble each document's token ids from the block index and the bucket responses."""
    if not block_index["numbers"][0].is_valid:
        return
    chunk_counts, codes, bucket_ids = map(
        _decompress_ints, block_index["numbers"][0].as_py()
    )
    token_ids, offsets, _ = _decode_packets(
        responses.sort_by("bucket")["ids"].combine_chunks(), vocab_size
    )
    code_order = np.argsort(np.argsort(bucket_ids, kind="stable"))
    ids_by_code = pa.ListArray.from_arrays(
        offsets.astype(np.int32), token_ids.astype(np.int32)
    ).take(code_order)

    doc_ids = block_index["docs"][0].values
    doc_offsets = _lengths_to_offsets(chunk_counts)
    for row_slice in balanced_slices(chunk_counts, _SLICE_BYTES // 4):
        slice_offsets = doc_offsets[row_slice.start : row_slice.stop + 1]
        chunk_tokens = ids_by_code.take(codes[slice_offsets[0] : slice_offsets[-1]])
        id_lists = pa.ListArray.from_arrays(
            chunk_tokens.offsets.take(slice_offsets - slice_offsets[0]),
            chunk_tokens.values,
        )
        yield pa.record_batch({"id": doc_ids[row_slice], "ids": id_lists})


def _decode(id_lists: pa.Array, model: SentencePieceProcessor) -> pa.Array:
    id_arrays = (ids.values.to_numpy() if ids.is_valid else () for ids in id_lists)
    return pa.array(
        [model.decode(ids) if len(ids) else "" for ids in id_arrays], pa.string()
    )


def _encode_packets(
    values: np.ndarray, offsets: np.ndarray, packet_starts: np.ndarray, terminator: int
) -> pa.Array:
    """Append ``terminator`` to each sequence and group the sequences into packets at ``packet_starts``."""
    terminated = np.insert(
        values.astype(np.min_scalar_type(terminator)), offsets[1:], terminator
    )
    packet_sizes = (
        np.diff(offsets[packet_starts] + packet_starts, append=len(terminated))
        * terminated.itemsize
    )
    return _build_string_array(packet_sizes, terminated).view(pa.binary())


def _decode_packets(
    packets: pa.Array, terminator: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Invert ``_encode_packets``, returning values, sequence offsets and each packet's first sequence."""
    data, byte_offsets = get_bytes_and_offsets(packets)
    terminated = data.view(np.min_scalar_type(terminator))
    ends = np.flatnonzero(terminated == terminator)
    packet_starts = np.searchsorted(ends, byte_offsets[:-1] // terminated.itemsize)
    return (
        terminated[terminated != terminator],
        np.append(0, ends - np.arange(len(ends))),
        packet_starts,
    )


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths)).astype(np.int32)


def _build_string_array(lengths: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(_lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(lengths), buffers)


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Compress 32-bit integers, splitting them into byte planes first as most high bytes are 0."""
    return zstandard.compress(
        numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(byte_planes.T).view("<i4").ravel()
