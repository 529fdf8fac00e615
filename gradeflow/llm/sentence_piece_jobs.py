"""The corpus job that encodes documents with a SentencePiece model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm.sentence_pieces import decode_documents, encode_documents
from gradeflow.llm.token_ids import tokenizer_file
from gradeflow.session import table_path


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, decode them again and report both results' checksums.

    ``n_source_bytes`` is how much of the text the ids lead back to: all of it.
    """
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_documents(spark.read.parquet(table_path(folder, "documents")), model)
    last = F.hex(F.substring(F.col("ends"), -4, 4))
    highest_first = F.concat(*(F.substring(last, place, 2) for place in (7, 5, 3, 1)))
    return decode_documents(encoded, model).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
        F.conv(highest_first, 16, 10).cast("long").alias("n_source_bytes"),
    )
