"""Expected job results, computed from each job's equivalent SQL or Python reference implementation."""

from polyloom.jobs.registry import discover_jobs, get_equivalent_sql
from tests.jobs.plain_python import files, matching, records, replays, storage, watching
from tests.support.compare import assert_same_rows
from tests.support.shops import run_duckdb

JOBS = discover_jobs()
REFERENCE_MODULES = (files, matching, records, replays, storage, watching)
REFERENCE_IMPLEMENTATIONS = {
    name: function
    for module in REFERENCE_MODULES
    for name, function in vars(module).items()
}
EXACT_JOBS = [
    name
    for name, job in JOBS.items()
    if get_equivalent_sql(job) or name in REFERENCE_IMPLEMENTATIONS
]
# Columns excluded from comparison because their values are implementation-defined.
IGNORED_COLUMNS = {
    "column_encryption_rotation": ["ciphertext"],
    "folder_backup_restore": ["archive_name"],
    "sensor_chunk_lifecycle": ["size_bytes"],
    "user_sync_publish": ["payload"],
    "xml_feed_extract": ["error_reason"],
}


def assert_expected_result(job_name, shop_dir, result):
    """Assert that a job's result, an Arrow table, matches the expected output for a shop dataset."""
    sql = get_equivalent_sql(JOBS[job_name])
    if sql:
        expected = run_duckdb(shop_dir, sql)
        assert result.column_names == expected.column_names
    else:
        expected = REFERENCE_IMPLEMENTATIONS[job_name](shop_dir)
    assert_same_rows(result.drop_columns(IGNORED_COLUMNS.get(job_name, [])), expected)
