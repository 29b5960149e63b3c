"""Publish accepted uploads to self-contained result folders that do not depend on the upload folder.

<out>/runs/run_provider=<p>/run_year=<y>/run_month=<m>/run_id=<id>/
    ParsedOutput/raw_parsed_invoice.csv    the run's parsed lines
    ParsedOutput/parser_manifest.json      parser row counts and totals
    Invoice/<name>                         a byte-for-byte copy of the upload
    provenance.json                        run metadata, with its provenance manifest or run-start receipt
    receipt.json                           the size and SHA-256 of each of the above; written last
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallygate.functions.money import TOTAL_TYPE, total
from tallygate.functions.sql import holds, to_named_columns, is_in
from tallygate.operators.distributed.joins import (
    exclude_ids,
    build_id_list,
    filter_by_ids,
)
from tallygate.operators.invoices import lookups, reports
from tallygate.operators.invoices.parsing import NUMBERED_LINE
from tallygate.plans._inputs import match_against
from tallygate.plans._uploads import (
    IS_PARSED,
    ParsedUploads,
    admit,
    parse_uploads,
    staged,
)
from tallygate.session import materialize_and_count, materialize
from tallygate.sinks.folders import Folder, stored
from tallygate.sinks.publication import (
    INVOICE_FOLDER,
    PARSED_CSV,
    PARSED_OUTPUT,
    PARSER_MANIFEST,
    upload_copies,
)
from tallygate.sinks.run_folders import (
    RUN_OF_PATH,
    Artifact,
    RunFolders,
    read_run_csv,
    run_addresses,
)
from tallygate.sinks.tables import OutputFolder
from tallygate.sources.file_trees import list_files, read_files
from tallygate.sources.landing import LandingZone
from tallygate.sources.provider_rules import load_providers
from tallygate.sources.tables import read_table

_RUNS_DIR = "runs"
_LINES = f"{PARSED_OUTPUT}/{PARSED_CSV}"
_MANIFEST = f"{PARSED_OUTPUT}/{PARSER_MANIFEST}"
_PROVENANCE = "provenance.json"
_RECEIPT = "receipt.json"
_METADATA_FILES = (_MANIFEST, _PROVENANCE, _RECEIPT)
_RUN_RELATIVE_PATH_SQL = "regexp_extract({}, '/run_id=[^/]+/(.*)')"
# The runs root, then the provider, year, month and run partitions.
_MAX_FOLDER_DEPTH = 5


def hand_over_folder(
    spark: SparkSession, upload_dir: str, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each accepted upload to its own result folder, and return the index of the intact folders.

    An upload is copied only after its parsed files pass verification, and one with a receipt is never reprocessed.
    The upload folder is not modified. Folders that fail verification are listed in the `damaged_folders` table.
    """
    out = OutputFolder(spark, out_dir)
    zone = LandingZone(spark, upload_dir)
    folders = RunFolders(spark, out.root, rows_per_file=None)
    runs = lookups.reconciling(read_table(spark, data_dir, "recon_runs"))
    listing = materialize(zone.listing())
    if folders.frozen.exists():
        runs = runs.join(
            folders.frozen.read().filter(f"artifact = '{_RECEIPT}'"),
            "run_id",
            "left_anti",
        )
    uploads = parse_uploads(
        zone, listing, admit(zone, listing, runs), load_providers(spark, data_dir)
    )
    accepted, count = materialize_and_count(uploads.runs.rows.filter(IS_PARSED))
    if count:
        _publish_results(folders, accepted, uploads, listing)
    index = out.save("result_index", index_results(spark, out.root))
    out.save("damaged_folders", index.filter("NOT intact").select("run_id"))
    return index.filter("intact").drop("intact")


def hand_over_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage every package in the `invoice_files` table as an upload and publish the accepted ones."""
    return hand_over_folder(spark, staged(spark, data_dir), data_dir, out_dir)


def index_results(spark: SparkSession, handover_dir: str) -> DataFrame:
    """Index each result folder from its own files; a folder is `intact` if its files match its receipt."""
    return _build_result_index(*_list_result_files(spark, handover_dir))


def reconcile_results(
    spark: SparkSession, handover_dir: str, data_dir: str
) -> DataFrame:
    """Resume runs from the parsed CSV in intact result folders; return row counts and amounts per run and status."""
    files = _list_result_files(spark, handover_dir)
    lines = stored(
        filter_by_ids(
            _read_parsed_lines(*files),
            build_id_list(_build_result_index(*files).filter("intact"), "run_id"),
        )
    )
    cleared_ids = build_id_list(
        lookups.cleared_runs(lines, read_table(spark, data_dir, "recon_runs")), "run_id"
    )
    return reports.status_totals(
        reports.raw(
            match_against(
                filter_by_ids(lines, cleared_ids), data_dir, has_repeats=False
            )
        )
    )


def _build_result_index(listing: DataFrame, root: str) -> DataFrame:
    is_metadata = is_in("name", _METADATA_FILES)
    text_expr = f"CASE WHEN {is_metadata} THEN string(content) END AS text"
    files = read_files(listing, root, f"if({is_metadata}, NULL, 0)").selectExpr(
        "*", text_expr
    )

    def parse_json(name: str, schema: str) -> str:
        return f"from_json(max(text) FILTER (WHERE name = '{name}'), '{schema}')"

    file_struct = "struct(name, size_bytes, sha256)"
    run_metadata = files.groupBy("run_id").agg(
        *to_named_columns(
            files=f"sort_array(collect_list({file_struct}) FILTER (WHERE name <> '{_RECEIPT}'))",
            source=f"max({file_struct}) FILTER (WHERE startswith(name, '{INVOICE_FOLDER}'))",
            parsed_sha256=f"max(sha256) FILTER (WHERE name = '{_LINES}')",
            manifest_sha256=f"max(sha256) FILTER (WHERE name = '{_MANIFEST}')",
            manifest=parse_json(
                _MANIFEST, f"path string, charge_rows bigint, input_total {TOTAL_TYPE}"
            ),
            run=parse_json(
                _PROVENANCE, "run_provider string, run_year int, run_month int"
            ),
            receipt=parse_json(
                _RECEIPT,
                "files array<struct<name: string, size_bytes: bigint, sha256: string>>",
            ),
        )
    )
    line_totals = (
        _read_parsed_lines(listing, root)
        .groupBy("run_id")
        .agg(*to_named_columns(line_count="count(*)", amount_total=total("amount")))
    )
    return run_metadata.join(line_totals, "run_id", "left").selectExpr(
        "run_id",
        *(f"run.run_{name} AS {name}" for name in ("provider", "year", "month")),
        "substring_index(manifest.path, '/', -1) AS source_name",
        "source.size_bytes AS source_bytes",
        "source.sha256 AS source_sha256",
        *("line_count", "amount_total", "manifest.charge_rows", "manifest.input_total"),
        *("parsed_sha256", "manifest_sha256"),
        f"{holds('files = receipt.files')} AS intact",
    )


def _publish_results(
    folders: RunFolders, runs: DataFrame, uploads: ParsedUploads, listing: DataFrame
) -> None:
    run_metadata = runs.join(
        listing.select("run_id", "file_id", "manifest"), "run_id"
    ).join(run_addresses(runs), "run_id")
    provenance = run_metadata.select(
        *run_addresses(runs).columns, "intake_mode", "file_id", "manifest", "receipt"
    )
    parsed_artifacts = [
        Artifact(
            _LINES,
            uploads.lines.select(*StructType.fromDDL(NUMBERED_LINE).names),
            ["row_id"],
        ),
        Artifact(_MANIFEST, uploads.accounting),
        Artifact(_PROVENANCE, provenance),
    ]
    written = []
    for artifacts in (parsed_artifacts, [upload_copies(uploads.packages)]):
        written.append(folders.publish(runs, artifacts, _RUNS_DIR))
        runs = exclude_ids(runs, folders.damaged(written[-1]).select("run_id"))
    file_struct = (
        f"struct({_RUN_RELATIVE_PATH_SQL.format('path')} AS name, size_bytes, sha256)"
    )
    receipts = (
        DataFrame.union(*written)
        .groupBy("run_id")
        .agg(*to_named_columns(files=f"sort_array(collect_list({file_struct}))"))
    )
    folders.publish(runs, [Artifact(_RECEIPT, receipts)], _RUNS_DIR)


def _list_result_files(spark: SparkSession, handover_dir: str) -> tuple[DataFrame, str]:
    """Return the `run_id`, `name` and `location` of every result file, and the root of those locations.

    Empty files and names starting with an underscore are skipped because they are markers written by other tools.
    """
    root = f"{Folder(spark, handover_dir).uri}/{_RUNS_DIR}"
    files = list_files(spark, root, _MAX_FOLDER_DEPTH).filter(
        "size_bytes > 0 AND location NOT RLIKE '(^|/)_[^/=]*(/|$)'"
    )
    path_columns = to_named_columns(
        run_id=RUN_OF_PATH.format("location"),
        name=_RUN_RELATIVE_PATH_SQL.format("location"),
    )
    return files.select(*path_columns, "location"), root


def _read_parsed_lines(listing: DataFrame, root: str) -> DataFrame:
    """Read the parsed invoice lines from all result folders."""
    return read_run_csv(
        listing.filter(f"name = '{_LINES}'"), root, StructType.fromDDL(NUMBERED_LINE)
    )
