"""A directory of windowed text files, with a manifest that tracks the current files.

Each write atomically commits one revision, which lists every file in the windows it changes::

    0000000001-write/sink_id=1/window_start_us=.../window_end_us=.../shard=0-of-2-lines-40/part-....txt
    0000000001-write/_index/manifest/

A file's logical name, such as ``out-10:00-10:05-0-of-2``, is stored only in the manifest because it
repeats daily and Hadoop file systems reject colons. The writing task encodes each file's line count
in its directory name, so the manifest can be built from a file listing alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lullwatch.archive.pieces import FILE_KEYS, in_pieces, should_split_into_parts
from lullwatch.functions.payloads import payload_size
from lullwatch.operators.joins import lookup_join
from lullwatch.operators.windows import WINDOW_KEYS, with_file_names
from lullwatch.session import MICRO_BATCH_BYTES
from lullwatch.sources.folders import Folder, create_file_stream_reader

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_WINDOW_DDL = "revision string, sink_id long, window_start_us long, window_end_us long"
_INDEX_DDL = {
    "manifest": f"""{_WINDOW_DDL}, shard int, num_shards int, filename_prefix string, file_suffix string,
        folder string, label string, file_name string, path string, line_count long, byte_count long,
        starts_with_mark boolean""",
    "line_ids": f"{_WINDOW_DDL}, line_id long, arrival_ts timestamp",
    "inherited": "path string, origin string, first_line long, line_count long",
}
_MERGE_REVISION_TAG = "merge"
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_PATH_BUCKETS = 1 << 16


class Archive:
    """Single-writer store of windowed text files. Readers see each line once, even if a write is interrupted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> Archive:
        """Open the archive at ``path``, raising if none exists so that a wrong path is not read as empty."""
        archive = cls(spark, path)
        if not any(
            archive.folder.has(f"{name}/_index") for name in archive.folder.names()
        ):
            raise ValueError(f"there is no archive at {path}")
        return archive

    def write(
        self, lines: DataFrame, sinks: DataFrame, batch_name: str | None = None
    ) -> None:
        """Overwrite the windows in ``lines`` with one file per shard of unescaped, LF-terminated ``line_text``.

        ``lines`` must have the window columns, ``shard`` and ``num_shards``. If ``position`` (from ``read``) is
        present, each file is sorted by it. If ``line_id`` is present, it is indexed with ``arrival_ts`` for
        later merges. The write is skipped if ``batch_name`` has already been committed.
        """
        label = f"batch-{batch_name}" if batch_name else "write"
        if not (batch_name and self.folder.labelled(label)):
            self._commit(
                label, lines, sinks, lines if "line_id" in lines.columns else None
            )

    def amend(
        self,
        new_lines: DataFrame,
        sinks: DataFrame,
        rewritten: DataFrame,
        kept: DataFrame,
    ) -> None:
        """Rewrite the files in ``rewritten`` with ``new_lines`` appended, and index the new line IDs.

        Together, ``rewritten`` and ``kept`` must contain every manifest row of the affected windows, with
        the target ``shard`` and ``num_shards`` values. The files in ``kept`` are left unchanged.
        """
        lines = self.read(rewritten).unionByName(new_lines, allowMissingColumns=True)
        # Match how ``position`` orders lines across files.
        shard_window = Window.partitionBy(*WINDOW_KEYS, "shard").orderBy(
            F.xxhash64("path"), "first_line"
        )
        first_line = F.sum("line_count").over(shard_window) - F.col("line_count")
        self._commit(
            _MERGE_REVISION_TAG,
            lines,
            sinks,
            new_lines,
            kept,
            self.parts(rewritten).withColumn("first_line", first_line),
        )

    def parts(self, files: DataFrame) -> DataFrame:
        """Split manifest rows into ranges of ``line_count`` lines starting at ``first_line``.

        A range's ``origin`` is the path of the file it was first written to and is stable across merges.
        Readers can use this lineage to identify the lines of a rewritten file they have already processed.
        """
        inherited_df = self._index("inherited")
        range_cols = ["path", "origin", "first_line", "line_count"]
        offsets_df = inherited_df.groupBy("path").agg(
            F.sum("line_count").alias("first_line")
        )
        new_ranges_df = (
            files.select("path", "line_count")
            .join(offsets_df, "path", "left")
            .fillna({"first_line": 0})
        )
        new_ranges_df = new_ranges_df.select(
            "path", "path", "first_line", F.col("line_count") - F.col("first_line")
        ).toDF(*range_cols)
        return files.drop("line_count").join(
            new_ranges_df.filter("line_count > 0").union(inherited_df), "path"
        )

    def manifest(self) -> DataFrame:
        """Return one row per current file, with its window, shard, name, ``path`` and measured size."""
        files = self._index("manifest")
        if len(self.folder.names()) <= 1:
            return files
        latest_df = files.groupBy(*WINDOW_KEYS).agg(F.max("revision").alias("revision"))
        return files.join(latest_df, [*WINDOW_KEYS, "revision"], "left_semi")

    def superseded(self) -> DataFrame:
        """Return the window and ``path`` of each superseded file, for cleanup by a retention policy."""
        return (
            self._index("manifest")
            .join(self.manifest(), "path", "left_anti")
            .select(*WINDOW_KEYS, "path")
            .distinct()
        )

    def line_ids(self) -> DataFrame:
        """Return each indexed line ID with its window, arrival time and the ``revision`` that added it.

        ``write`` overwrites its windows, so IDs indexed for those windows before the write are excluded.
        """
        ids_df = self._index("line_ids")
        overwrite_revisions = sorted(
            set(self.folder.names()[1:])
            - set(self.folder.labelled(_MERGE_REVISION_TAG))
        )
        if not overwrite_revisions:
            return ids_df
        overwrites_df = self._index("manifest").filter(
            F.col("revision").isin(overwrite_revisions)
        )
        resets_df = overwrites_df.groupBy(*WINDOW_KEYS).agg(
            F.max("revision").alias("reset")
        )
        return (
            lookup_join(ids_df, resets_df, WINDOW_KEYS, "left")
            .filter("reset IS NULL OR revision >= reset")
            .drop("reset")
        )

    def read(self, files: DataFrame | None = None) -> DataFrame:
        """Read the physical lines of ``files``, a set of manifest rows that defaults to the full manifest.

        Each row has ``line_text`` (split on LF only), its ``position`` and its file's manifest columns.
        The scan starts at the oldest requested revision and prunes files by hashing their paths into a
        fixed number of buckets. The join then drops any false positives from bucket collisions.
        """
        files = self.manifest() if files is None else files
        bucket_expr = f"pmod(xxhash64(path), {_PATH_BUCKETS})"
        min_revision, buckets = files.agg(
            F.min(F.substring_index("path", "/", 1)), F.collect_set(F.expr(bucket_expr))
        ).first()
        revision_paths = [
            self.folder.child(name)
            for name in self.folder.names()
            if min_revision and name >= min_revision
        ]
        raw_df = _with_file_metadata(
            self.spark.read.text(revision_paths, **_TEXT_OPTIONS)
        )
        return self.identify(
            raw_df.filter(f"{bucket_expr} IN ({', '.join(map(str, buckets or [-1]))})"),
            files,
        )

    def stream(self) -> DataFrame:
        """Stream the raw lines of every file in every revision. Pass each micro-batch to ``identify``."""
        reader = create_file_stream_reader(self.spark, "value string").option(
            "maxBytesPerTrigger", MICRO_BATCH_BYTES
        )
        return _with_file_metadata(reader.text(self.folder.path, **_TEXT_OPTIONS))

    def identify(self, raw_df: DataFrame, files: DataFrame) -> DataFrame:
        """Filter raw lines to those from ``files`` and return them with the same schema as ``read``."""
        position = F.struct(
            F.xxhash64("path").alias("file"),
            "split",
            F.monotonically_increasing_id().alias("row"),
        )
        lines = lookup_join(
            raw_df.withColumn("position", position).drop("split"), files, ["path"]
        )
        return (
            lines
            if files.filter("starts_with_mark").isEmpty()
            else _restore_byte_order_marks(lines)
        )

    def identify_parts(self, raw_df: DataFrame, line_ranges: DataFrame) -> DataFrame:
        """Return the window and ``line_text`` of the raw lines within ``line_ranges``.

        ``line_ranges`` must include each file's total ``file_lines``. Only partially selected files are row-numbered.
        """
        is_whole_file = (F.sum("line_count") >= F.max("file_lines")).alias("whole")
        files = line_ranges.groupBy(*WINDOW_KEYS, "path", "starts_with_mark").agg(
            is_whole_file
        )
        lines = self.identify(raw_df, files)
        if files.filter("NOT whole").isEmpty():
            return lines.select(*WINDOW_KEYS, "line_text")
        line_number = (
            F.row_number().over(Window.partitionBy("path").orderBy("position")) - 1
        )
        numbered_df = lines.filter("NOT whole").withColumn("number", line_number)
        selected_df = numbered_df.join(
            line_ranges.select("path", "first_line", "line_count"), "path"
        )
        selected_df = selected_df.filter(
            "number >= first_line AND number < first_line + line_count"
        )
        return (
            lines.filter("whole")
            .select(*WINDOW_KEYS, "line_text")
            .union(selected_df.select(*WINDOW_KEYS, "line_text"))
        )

    def _commit(
        self,
        label: str,
        lines: DataFrame,
        sinks: DataFrame,
        line_ids: DataFrame | None,
        kept: DataFrame | None = None,
        inherited_df: DataFrame | None = None,
    ) -> None:
        def write_revision(staging_path: str, revision: str) -> None:
            _write_text(lines, staging_path)
            files = _list_files(self.spark, staging_path).withColumn(
                "path", F.concat(F.lit(f"{revision}/"), "path")
            )
            if kept is not None:
                files = files.unionByName(kept.select(*files.columns))
            index_tables = {"manifest": with_file_names(files, sinks)}
            if line_ids is not None:
                index_tables["line_ids"] = line_ids.select(
                    *WINDOW_KEYS, "line_id", "arrival_ts"
                )
            if inherited_df is not None:
                lineage_df = inherited_df.drop("path").join(
                    files.select(*WINDOW_KEYS, "shard", "path"), [*WINDOW_KEYS, "shard"]
                )
                index_tables["inherited"] = lineage_df.select(
                    "path", "origin", "first_line", "line_count"
                )
            for name, df in index_tables.items():
                df.withColumn("revision", F.lit(revision)).write.parquet(
                    f"{staging_path}/_index/{name}"
                )

        self.folder.commit_version(label, write_revision)

    def _index(self, name: str) -> DataFrame:
        index_paths = [f"{revision}/_index/{name}" for revision in self.folder.names()]
        return self.folder.read(
            list(filter(self.folder.has, index_paths)),
            StructType.fromDDL(_INDEX_DDL[name]),
        )


def stored_size() -> Column:
    """Return the on-disk size of ``line_text`` in bytes, including the trailing LF."""
    return payload_size(F.col("line_text")) + 1


def _write_text(lines: DataFrame, path: str) -> None:
    staging_dir = Folder(lines.sparkSession, path)
    if should_split_into_parts(lines, staging_dir):
        with in_pieces(lines, stored_size()) as split_df:
            _write_files(split_df, path, ["piece"])
        _concat_part_files(staging_dir)
    else:
        _write_files(lines, path, [])


def _write_files(lines: DataFrame, path: str, split_cols: list[str]) -> None:
    """Write one file per shard and combination of ``split_cols`` values, appending the values to its directory name."""
    partition_keys = [*FILE_KEYS, *split_cols]
    text = F.col("line_text")
    position_cols = (
        [F.isnull("position"), F.col("position")] if "position" in lines.columns else []
    )
    sort_key = F.struct(
        *position_cols, text.startswith(BYTE_ORDER_MARK).alias("marked")
    )
    file_window = Window.partitionBy(*partition_keys)
    line_count = F.sum(stored_size() - payload_size(F.replace(text, F.lit("\n")))).over(
        file_window
    )
    # File creation is slow regardless of file size, so small partitions must not be coalesced.
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        lines.repartition(num_partitions, *partition_keys)
        .withColumn(
            "shard",
            _shard_folder(
                line_count, F.min(sort_key).over(file_window)["marked"], *split_cols
            ),
        )
        .sortWithinPartitions(*FILE_KEYS, sort_key)
        .select(*FILE_KEYS, "line_text")
        .write.partitionBy(*FILE_KEYS)
        .option("maxRecordsPerFile", 0)
        .text(path, compression="none", lineSep="\n")
    )


def _shard_folder(line_count: Column, has_bom: Column, *suffix_cols: str) -> Column:
    name_parts = [
        "shard",
        F.lit("of"),
        "num_shards",
        F.lit("lines"),
        line_count,
        F.when(has_bom, "marked"),
        *suffix_cols,
    ]
    return F.concat_ws("-", *name_parts)


def _concat_part_files(staging_dir: Folder) -> None:
    """Concatenate each multi-part shard into one file. Only file metadata is collected to the driver."""
    part_number = F.regexp_extract("path", r"(\d+)/[^/]+$", 1).cast("long")
    sorted_parts = F.sort_array(
        F.collect_list(F.struct(part_number, "path", "starts_with_mark"))
    ).alias("pieces")
    shards = _list_files(staging_dir.spark, staging_dir.path).groupBy(
        *FILE_KEYS, "num_shards"
    )
    multipart_df = shards.agg(
        sorted_parts, F.sum("line_count").alias("line_count")
    ).filter(F.size("pieces") > 1)
    shard_dir = _shard_folder(
        F.col("line_count"), F.col("pieces")[0]["starts_with_mark"]
    )
    for row in multipart_df.withColumn("shard", shard_dir).toLocalIterator():
        partition_path = "/".join(f"{name}={row[name]}" for name in FILE_KEYS)
        staging_dir.concatenate(
            [part.path for part in row.pieces], f"{partition_path}/part-joined.txt"
        )


def _list_files(spark: SparkSession, staging_path: str) -> DataFrame:
    """List a revision's files, deriving metadata from their relative paths and sizes without opening them."""
    relative_path = F.substring_index("path", "/", -5)
    partition_values = F.str_to_map(relative_path, F.lit("/"), F.lit("="))
    name_parts = F.split(partition_values["shard"], "-")
    return spark.read.load(staging_path, "binaryFile", recursiveFileLookup=True).select(
        *(partition_values[name].cast("long").alias(name) for name in WINDOW_KEYS),
        name_parts[0].cast("int").alias("shard"),
        name_parts[2].cast("int").alias("num_shards"),
        relative_path.alias("path"),
        name_parts[4].cast("long").alias("line_count"),
        F.col("length").alias("byte_count"),
        F.array_contains(name_parts, "marked").alias("starts_with_mark"),
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("value").alias("line_text"),
        F.substring_index("_metadata.file_path", "/", -6).alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
    )


def _restore_byte_order_marks(lines: DataFrame) -> DataFrame:
    """Restore the byte order mark (BOM) that Spark's text reader strips from the start of a file."""
    in_bom_split = F.col("starts_with_mark") & (F.col("position.split") == 0)
    is_first_line = (
        F.row_number().over(Window.partitionBy("path").orderBy("position")) == 1
    )
    restored_text = F.concat(
        F.when(is_first_line, BYTE_ORDER_MARK).otherwise(""), "line_text"
    )
    return lines.filter(~in_bom_split).unionByName(
        lines.filter(in_bom_split).withColumn("line_text", restored_text)
    )
