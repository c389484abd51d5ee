"""Test named sources, schema validation and landing. The database is in memory and opens no port."""

import uuid
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException
from pyspark.sql import DataFrameWriter

from lendpulse.definitions import definition
from lendpulse.errors import SchemaMismatchError, SourceFailure
from lendpulse.functions.json_values import LOSSLESS_JSON_OPTIONS
from lendpulse.jobs import lead_table
from lendpulse.jobs.catch_up import level
from lendpulse.jobs.extract import extract, land
from lendpulse.jobs.quality import check_sources
from lendpulse.plans.payments import returned_percent
from lendpulse.sources.named import (
    DatabaseSource,
    FolderSource,
    RelationMapping,
    Sources,
    load,
)
from lendpulse.sources.schemas import CALL_CENTER, KPI_RELATIONS, LENDING, schema_of
from lendpulse.sources.tables import Table
from tests.support import (
    AS_OF,
    make_arrow_table,
    assert_matches_sql,
    at,
    make_df,
    make_records,
    rows_of,
    sorted_rows,
    write_input_tables,
)

# 02:30 on this date does not exist in the session's time zone (DST gap).
LEADS = [
    ("000123", at("2021-03-14 02:30:00.123456")),
    ("o'k ", None),
    ("None", None),
    (None, at("2022-01-01")),
]


@pytest.fixture
def database(spark):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    make_df(spark, "leads", []).write.option(
        "createTableColumnTypes", "loan_number VARCHAR(9)"
    ).jdbc(url, "leads")
    source = DatabaseSource(spark, CALL_CENTER, url)
    source.table("leads").append(make_df(spark, "leads", LEADS))
    return source


@pytest.mark.parametrize("name", ["", "  ", None, "warehouse"])
def test_blank_and_unknown_source_names_are_rejected(spark, name):
    with pytest.raises(ValueError, match="source"):
        Sources.in_folder(spark, "anywhere")[name]


def test_schema_mismatch_reports_all_invalid_columns(spark, tmp_path):
    pq.write_table(
        make_arrow_table("stat_at timestamp, obj int", []),
        tmp_path / "agent_stats.parquet",
    )
    with pytest.raises(
        SchemaMismatchError, match="agent is missing.*stat_at is timestamp,.*obj is int"
    ):
        load(spark, tmp_path, "agent_stats")


def test_source_maps_custom_names_and_widens_types(spark, tmp_path):
    pq.write_table(
        make_arrow_table("Id int, Created date", [(7, date(2022, 1, 1))]),
        tmp_path / "Clients.parquet",
    )
    null_columns = dict.fromkeys(
        ["phone", "email", "monthly_income", "pay_frequency"], "NULL"
    )
    mapping = {
        "table": "Clients",
        "columns": {"client_id": "Id", "created_at": "Created", **null_columns},
    }
    sources = Sources.configured(
        spark, {LENDING: {"folder": str(tmp_path), "relations": {"borrowers": mapping}}}
    )
    borrowers_df = sources[LENDING].read("borrowers")
    assert borrowers_df.schema == schema_of("borrowers")
    assert rows_of(borrowers_df) == [(7, at("2022-01-01"), None, None, None, None)]


@pytest.mark.parametrize("file_format", ["json", "csv", "orc"])
def test_non_parquet_formats_round_trip(spark, tmp_path, file_format):
    writer = make_df(spark, "leads", LEADS).write.format(file_format)
    writer.save(
        f"{tmp_path}/leads.{file_format}",
        header=True,
        ignoreTrailingWhiteSpace=False,
        **LOSSLESS_JSON_OPTIONS,
    )
    source = FolderSource(spark, CALL_CENTER, str(tmp_path), format=file_format)
    assert rows_of(source.read("leads")) == sorted_rows(LEADS)


def test_partitioned_jdbc_read_infers_bounds(spark, database):
    mapping = RelationMapping(
        options={"partitionColumn": '"record_id"', "numPartitions": "3"}
    )
    rows = [(record_id, at("2022-01-01"), "{}") for record_id in (5, 50, 500, None)]
    make_df(spark, "lead_records", rows).write.jdbc(database.location, "lead_records")
    df = DatabaseSource(
        spark, LENDING, database.location, layouts={"lead_records": mapping}
    ).read("lead_records")
    assert (df.rdd.getNumPartitions(), rows_of(df)) == (3, sorted_rows(rows))


def test_database_table_supports_append_upsert_and_clear(spark, database):
    sources = Sources(database)
    loans = make_df(
        spark,
        "loans",
        make_records(
            "loan_number applied_at", ("000123", "2022-03-01"), ("7", "2022-03-02")
        ),
    )
    lead_table.append_recent_applications(sources, CALL_CENTER, "leads", loans, AS_OF)
    applications = [("000123", at("2022-03-01")), ("7", at("2022-03-02"))]
    assert rows_of(database.read("leads")) == sorted_rows(LEADS + applications)
    lead_table.sync_applications(sources, CALL_CENTER, "leads", loans)
    assert rows_of(database.read("leads")) == sorted_rows(LEADS[1:] + applications)
    lead_table.clear_table(sources, CALL_CENTER, "leads")
    assert rows_of(database.read("leads")) == []


def test_upsert_accepts_key_at_max_column_length(spark, database):
    loan_number = "7" * 900
    initial_df = make_df(spark, "leads", [(loan_number, None)])
    initial_df.write.option("createTableColumnTypes", "loan_number VARCHAR(900)").jdbc(
        database.location, "wide"
    )
    database.table("wide").upsert(
        make_df(spark, "leads", [(loan_number, "2022-03-01")]), ["loan_number"]
    )
    assert rows_of(database.table("wide").read()) == [(loan_number, at("2022-03-01"))]


def test_failed_database_upsert_preserves_existing_rows(spark, database):
    updates_df = make_df(spark, "leads", [("000123", None), ("longer than nine", None)])
    with pytest.raises(Exception, match="truncation"):
        database.table("leads").upsert(updates_df, ["loan_number"])
    assert rows_of(database.read("leads")) == sorted_rows(LEADS)


def test_retried_staging_write_does_not_duplicate_rows(spark, database, monkeypatch):
    original_save = DataFrameWriter.save
    retries = ["one made-up retry"]

    def save_and_retry(writer, **options):
        original_save(writer, **options)
        if options.get("mode") == "append" and retries and retries.pop():
            original_save(writer, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save_and_retry)
    database.table("leads").append(make_df(spark, "leads", [("new", None)]))
    assert (rows_of(database.read("leads")), retries) == (
        sorted_rows([*LEADS, ("new", None)]),
        [],
    )


def test_table_name_validation_rejects_sql_injection_and_path_traversal(
    spark, database
):
    for source, name in (
        (database, "leads; DROP TABLE leads"),
        (FolderSource(spark, LENDING, "x"), "../leads"),
    ):
        with pytest.raises(ValueError, match="plain table name"):
            source.table(name)


def test_query_binds_parameters_and_rejects_ddl(spark, database):
    statement = "WITH hits AS (SELECT '{x}' FROM leads WHERE loan_number = :number) SELECT count(*) FROM hits;"
    assert database.query(statement, {"number": "o'k "}).first()[0] == 1
    assert not spark.catalog.tableExists("leads")
    with pytest.raises(ParseException):
        database.query("DROP TABLE leads")


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT count(*) FROM leads WHERE loan_number IS DISTINCT FROM 'LOANS<-'",
        "SELECT count(*) AS payments FROM LEADS AS loans -- unlike calls",
        "/* FROM borrowers */ SELECT (SELECT count(*) FROM `leads`)",
        "WITH loans AS (SELECT * FROM leads), calls AS (SELECT * FROM loans) SELECT count(*) FROM calls",
        "WITH leads AS (SELECT count(*) AS n FROM leads) SELECT n FROM leads",
        "SELECT length('{ab}')",
        "SELECT count(*) FROM leads; -- done",
        "SELECT count(*) -- all; of them\nFROM leads WHERE '; --' != '' ;; /* done; at last */",
        "WITH step0 AS (FROM leads), "
        + ", ".join(f"step{n + 1} AS (FROM step{n})" for n in range(40))
        + " SELECT count(*) FROM step40",
        "WITH RECURSIVE loans (n) AS (SELECT 1 FROM leads UNION ALL SELECT n + 1 FROM loans WHERE n < 4) "
        "SELECT max(n) FROM loans",
        "FROM leads |> AGGREGATE count(*)",
    ],
)
def test_query_loads_only_referenced_tables(database, statement):
    assert database.query(statement).first()[0] == 4


@pytest.mark.parametrize(
    ("name", "value"), [(":t", "leads"), (":t", "`LEADS`"), ("'le' || :t", "ads")]
)
def test_query_resolves_parameterized_table_identifier(database, name, value):
    assert (
        database.query(
            f"SELECT count('😀') FROM IDENTIFIER({name})", {"t": value}
        ).first()[0]
        == 4
    )


@pytest.mark.parametrize(
    "statement",
    [
        "FROM IDENTIFIER(:t)",
        "FROM parquet.`/somewhere`",
        "SELECT * FROM (WITH private AS (FROM leads) FROM private), private",
        "WITH early AS (FROM private), private AS (FROM leads) FROM early",
    ],
)
def test_query_rejects_relations_outside_source(spark, database, statement):
    spark.range(1).createOrReplaceTempView("private")
    with pytest.raises(ValueError, match="plain names"):
        database.query(statement, {"t": "private"})


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT 1; DROP TABLE leads",
        "SELECT 1) UNION (SELECT 2",
        "FROM leads INSERT INTO leads SELECT *;",
    ],
)
def test_query_requires_single_read_only_statement(database, statement):
    with pytest.raises(ParseException):
        database.query(statement)


def test_query_accepts_parameters_in_place_of_literals(database):
    statement = """
        SELECT CAST(count(*) / 3 AS DECIMAL(5, :places)) FROM IDENTIFIER(lower(:t))
        WHERE received_at >= :day - INTERVAL :days DAY OR array_contains(:numbers, loan_number)
    """
    params = {
        "places": 2,
        "t": "LEADS",
        "day": date(2022, 1, 3),
        "days": "2",
        "numbers": ["None"],
        "unused": None,
    }
    assert database.query(statement, params).first()[0] == Decimal("0.67")


def test_query_raises_source_read_error_for_missing_table(database):
    with pytest.raises(SourceFailure, match="cannot read loans"):
        database.query(
            "SELECT * FROM leads WHERE loan_number IN (SELECT loan_number FROM loans)"
        )


def test_query_reads_undeclared_table_only_when_allowlisted(spark, database):
    make_df(spark, "goal int", [(40,)]).write.jdbc(database.location, "targets")
    assert rows_of(
        database.query("SELECT goal FROM targets", relations=["targets"])
    ) == [(40,)]
    with pytest.raises(ValueError, match="plain names"):
        database.query("SELECT goal FROM targets")


@pytest.mark.parametrize(
    "value",
    ["' OR '' = '", "\\' OR true --", ":other", "${spark.app.name}", LEADS[0][1]],
)
def test_query_binds_parameter_values_verbatim(database, value):
    # The string values are synthetic SQL injection attempts.
    assert (
        database.query(
            "SELECT :value FROM leads", {"value": value, "other": 1}
        ).first()[0]
        == value
    )


def test_landed_tables_match_source_and_prune_month_partitions(
    spark, awkward_folder, tmp_path
):
    extract(Sources.in_folder(spark, awkward_folder), str(tmp_path))
    for relation in (*KPI_RELATIONS[LENDING], *KPI_RELATIONS[CALL_CENTER]):
        source_df = load(spark, awkward_folder, relation)
        assert rows_of(
            load(spark, tmp_path, relation).select(*source_df.columns)
        ) == rows_of(source_df)

    # Corrupt a month outside the reporting period; partition pruning should skip its files.
    for part_file in tmp_path.glob(
        "payments/data/*/effective_at_month=2021-11-01/*.parquet"
    ):
        part_file.write_text("damaged")
    landed, direct = (
        returned_percent(load(spark, folder, "payments"), AS_OF)
        for folder in (tmp_path, awkward_folder)
    )
    assert rows_of(landed) == rows_of(direct)


def test_failed_read_preserves_landed_table(spark, database, tmp_path):
    land(database, "leads", str(tmp_path))
    # The second row of this synthetic file is malformed and fails only at parse time.
    (tmp_path / "incoming.csv").write_text(
        "loan_number,received_at\n1,2022-01-01\n2,yesterday\n"
    )
    malformed_source = FolderSource(
        spark,
        CALL_CENTER,
        str(tmp_path),
        layouts={"leads": RelationMapping("incoming")},
        format="csv",
    )
    with pytest.raises(SourceFailure, match="could not be copied"):
        land(malformed_source, "leads", str(tmp_path))
    assert rows_of(load(spark, tmp_path, "leads")) == sorted_rows(LEADS)


def test_landed_table_syncs_database_changes(spark, database, tmp_path):
    land(database, "leads", str(tmp_path))
    database.table("leads").upsert(
        make_df(spark, "leads", [("None", "2022-03-01"), ("7", None)]), ["loan_number"]
    )
    assert level(database, "leads", str(tmp_path)) == (2, 1)
    assert rows_of(load(spark, tmp_path, "leads")) == rows_of(database.read("leads"))


def test_violation_counts_match_sql_without_broadcast(
    spark, awkward_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr("lendpulse.jobs.quality.is_small", lambda keys: False)
    report = check_sources(
        Sources.in_folder(spark, awkward_folder), Table(spark, str(tmp_path))
    )
    assert_matches_sql(report, awkward_folder, definition("source_faults"))


def test_quarantine_stores_failing_rows_with_violated_rule(spark, tmp_path):
    payments = make_records(
        "payment_id loan_id status amount", *[(1, 9, " ", Decimal("1.50"))] * 3
    )
    quarantine = Table(spark, str(tmp_path / "quarantine"))
    check_sources(
        Sources.in_folder(spark, write_input_tables(tmp_path, payments=payments)),
        quarantine,
    )
    quarantined_df = quarantine.read().selectExpr(
        "*", "get_json_object(row, '$.amount') AS amount"
    )
    assert rows_of(
        quarantined_df.groupBy("relation", "rule", "amount").sum("failed_rows")
    ) == [
        ("payments", "blank_status", "1.5", 3),
        ("payments", "missing_time", "1.5", 3),
        ("payments", "repeated_row", "1.5", 2),
        ("payments", "unknown_parent", "1.5", 3),
    ]
