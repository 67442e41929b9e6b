"""Jobs over documents: paper headers, questions, answer keys, source page slicing and uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examforge.operators import answer_keys, extract
from examforge.operators import documents as ops
from examforge.session import new_output_folder
from examforge.sources.documents import answer_key_files, readable_documents
from examforge.sources.files import write_files
from examforge.sources.sinks import materialize, write_new
from examforge.sources.tables import read_appended, read_table


def extract_paper_headers(spark: SparkSession, root: str) -> DataFrame:
    """Paper code and academic year read from each Markdown document's own text."""
    docs = readable_documents(read_table(spark, root, "exam_files"))
    return extract.paper_headers(docs)


def extract_questions(spark: SparkSession, root: str) -> DataFrame:
    """Each Markdown document split into numbered questions with stem, options and figures."""
    docs = readable_documents(read_table(spark, root, "exam_files"))
    return extract.question_blocks(docs)


def _key_files(spark: SparkSession, root: str) -> DataFrame:
    return answer_key_files(read_table(spark, root, "exam_files"))


def load_answer_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every answer-key file read into one (academic_year, code, question_number) -> answer table."""
    return answer_keys.dedupe_answer_keys(answer_keys.answer_key_rows(_key_files(spark, root)))


def answer_key_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Key lines and files that cannot be loaded, with the reason."""
    return answer_keys.answer_key_rejects(_key_files(spark, root))


def answer_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys given more than once with different answers, and the answer the load keeps."""
    return answer_keys.answer_key_conflicts(answer_keys.answer_key_rows(_key_files(spark, root)))


def slice_source_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cut compiled sources into one document per slice by the manifest's inclusive page ranges.

    Writes ``<out>/slices`` (the pages of each slice), ``<out>/documents`` (one Markdown file per slice, named by its id) and
    ``<out>/rejected_slices``; returns the sliced pages.
    """
    out = out or new_output_folder(spark, "slice_source_documents")
    pages = read_table(spark, root, "source_pages")
    manifest = read_table(spark, root, "slice_manifest")
    write_new(ops.rejected_slices(manifest), f"{out}/rejected_slices")
    sliced = write_new(ops.slice_pages(pages, manifest), f"{out}/slices")
    write_files(ops.slice_files(ops.slice_texts(pages, manifest)), f"{out}/documents")
    return sliced


def source_page_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The page texts of each slice joined into one Markdown document.

    Writes ``<out>/texts``, ``<out>/documents`` (one Markdown file per slice) and ``<out>/rejected_slices``; returns the texts.
    """
    out = out or new_output_folder(spark, "source_page_text")
    manifest = read_table(spark, root, "slice_manifest")
    write_new(ops.rejected_slices(manifest), f"{out}/rejected_slices")
    texts = write_new(ops.slice_texts(read_table(spark, root, "source_pages"), manifest), f"{out}/texts")
    write_files(ops.slice_files(texts), f"{out}/documents")
    return texts


def slice_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the slice manifest against the source pages."""
    return ops.slice_coverage(read_table(spark, root, "source_pages"), read_table(spark, root, "slice_manifest"))


def upload_admission(spark: SparkSession, root: str) -> DataFrame:
    """Whether each upload is accepted for conversion, and the name of its Markdown output."""
    return ops.upload_admission(read_table(spark, root, "uploads"))


def convert_uploads(spark: SparkSession, root: str, make_converter, out: str | None = None, parts: int = 4) -> DataFrame:
    """Convert admitted uploads with ``make_converter`` and save one Markdown output per document.

    Uploads are converted in ``parts`` steps. Each step writes its documents, one file ``<upload_id>/<location>`` each under
    ``<out>/documents``, and then enters its uploads in the log ``<out>/conversions``, failures included. Rerunning with the
    same ``out`` converts only uploads that the log lacks, so a stop loses one step at most. Returns the manifest.
    """
    out = out or new_output_folder(spark, "convert_uploads")
    uploads = read_table(spark, root, "uploads")
    log = f"{out}/conversions"
    step = F.pmod(F.xxhash64("upload_id"), F.lit(parts))
    for number in range(parts):
        finished = read_appended(spark, log, ops.CONVERSION_SCHEMA).select("upload_id")
        waiting = uploads.where(step == number).join(finished, "upload_id", "left_anti")
        if ops.upload_admission(waiting).where("status_code = 200").isEmpty():
            continue
        converted = materialize(ops.convert_uploads(waiting, make_converter), "conversions")
        write_files(converted.where("error is null").select(
            F.concat_ws("/", F.col("upload_id").cast("string"), "location").alias("name"), F.col("markdown").alias("content")),
            f"{out}/documents")
        converted.write.mode("append").parquet(log)
    return ops.conversion_manifest(read_appended(spark, log, ops.CONVERSION_SCHEMA))
