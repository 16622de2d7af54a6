"""DuckDB SQL equivalents of the queries in :mod:`spinbook.plans.loading`, computed without writing any files."""

from collections.abc import Callable

from spinbook.plans.cohorts_sql import ROW_WEIGHTED_REPORT, row_weighted_report_sql
from spinbook.plans.loading import AMOUNT_COLUMNS, DATASETS, LINE_TABLES, TIME_COLUMNS
from spinbook.plans.spins_sql import (
    AWARDS_IN_CENTS,
    BEST_CLOSED_SESSIONS,
    awards_in_cents_sql,
)
from spinbook.sources.datasets import LOGINS, SPINS, Dataset, Field

_IN_DATE_RANGE = "datafile_date BETWEEN '20240301' AND '20240313'"
_LINE_WITHOUT_BOM = "regexp_replace(raw_line, '^' || chr(65279), '')"
_JSON_OBJECT = "if(json_type(try_cast(line AS JSON)) = 'OBJECT', line, NULL)::JSON"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _file_date_sql(dataset: Dataset) -> str:
    date_digits = (
        rf"regexp_extract(file_name, '^{dataset.file_prefix}_(\d{{8}})\.jsn$', 1)"
    )
    return f"strftime(try_strptime({date_digits}, '%Y%m%d'), '%Y%m%d')"


def _field_value_sql(field: Field) -> str:
    raw_value = f"(j ->> '$.{field.path}')"
    json_type = f"json_type(j, '$.{field.path}')"
    if field.data_type == "string":
        return (
            raw_value
            if field.if_absent is None
            else f"if({json_type} IS NULL, '{field.if_absent}', {raw_value})"
        )
    if field.data_type == "timestamp_ntz":
        return f"if(regexp_full_match({raw_value}, '{_TIMESTAMP_PATTERN}'), try_cast({raw_value}[:19] AS TIMESTAMP), NULL)"
    return f"""try_cast(CASE WHEN {json_type} = 'BOOLEAN' THEN if({raw_value} = 'true', '1', '0')
                             WHEN regexp_full_match({raw_value}, '{_NUMBER_PATTERN}') THEN {raw_value} END AS {field.data_type})"""


def records_sql(dataset: Dataset) -> str:
    def parse_failure_sql(*data_types: str) -> str:
        return " OR ".join(
            f"{f.column} IS NULL AND ({f.required} OR (j ->> '$.{f.path}') IS NOT NULL)"
            for f in dataset.fields
            if f.data_type.startswith(data_types)
        )

    parent_paths = sorted(
        {f"$.{field.path}".rpartition(".")[0] for field in dataset.fields}
    )
    missing_parent_condition = " OR ".join(
        f"json_type(j, '{path}') IS DISTINCT FROM 'OBJECT'" for path in parent_paths
    )
    return f"""
    WITH lines AS (
        SELECT line_no, {_file_date_sql(dataset)} AS datafile_date, {_LINE_WITHOUT_BOM} AS line FROM {LINE_TABLES[dataset.name]}
    ),
    objects AS (SELECT *, {_JSON_OBJECT} AS j FROM lines WHERE trim(line, ' ') <> ''),
    typed AS (SELECT *, {", ".join(f"{_field_value_sql(f)} AS {f.column}" for f in dataset.fields)} FROM objects),
    checked AS (
        SELECT *, CASE WHEN j IS NULL THEN 'not_json' WHEN {missing_parent_condition} THEN 'no_parent'
                       WHEN {parse_failure_sql("timestamp")} THEN 'bad_time'
                       WHEN {parse_failure_sql("bigint", "decimal")} THEN 'bad_number' END AS error
        FROM typed
    )
    SELECT line_no, datafile_date, {", ".join(f"if(error IS NULL, {c}, NULL) AS {c}" for c in dataset.columns)}, error
    FROM checked
    """


def file_stats_sql(dataset: Dataset) -> str:
    return f"""
    SELECT datafile_date, count(line_no) - count(error) AS file_rows, count(error) AS bad_lines,
           CASE WHEN bad_lines > 0 THEN 'failed' WHEN file_rows = 0 THEN 'cleared' ELSE 'loaded' END AS outcome
    FROM (SELECT {_file_date_sql(dataset)} AS datafile_date FROM landing_files)
    LEFT JOIN ({records_sql(dataset)}) USING (datafile_date)
    WHERE datafile_date IS NOT NULL GROUP BY datafile_date
    """


def loaded_table_sql(dataset: Dataset, date_filter: str = _IN_DATE_RANGE) -> str:
    columns = ", ".join(["datafile_date", *dataset.columns])
    return f"""
    WITH replaced AS (SELECT datafile_date FROM ({file_stats_sql(dataset)}) WHERE bad_lines = 0 AND {date_filter})
    SELECT {columns} FROM {dataset.name} ANTI JOIN replaced USING (datafile_date)
    UNION ALL SELECT {columns} FROM ({records_sql(dataset)}) SEMI JOIN replaced USING (datafile_date)
    """


def _union_all_datasets(build_query: Callable[[Dataset], str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{d.name}' AS table_name, * FROM ({build_query(d)})" for d in DATASETS
    )


def _load_outcomes_sql(dataset: Dataset) -> str:
    return f"""
    WITH days AS (SELECT unnest(range(20240301, 20240314))::VARCHAR AS datafile_date),
    before_load AS (SELECT datafile_date, count(*) AS n FROM {dataset.name} GROUP BY ALL),
    after_load AS (SELECT datafile_date, count(*) AS n FROM ({loaded_table_sql(dataset)}) GROUP BY ALL)
    SELECT datafile_date, '{dataset.file_prefix}_' || datafile_date || '.jsn' AS file_name,
           coalesce(outcome, 'missing') AS status, coalesce(bad_lines, 0) AS bad_lines,
           coalesce(before_load.n, 0) AS rows_before, coalesce(after_load.n, 0) AS rows_after
    FROM days LEFT JOIN ({file_stats_sql(dataset)}) USING (datafile_date)
    LEFT JOIN before_load USING (datafile_date) LEFT JOIN after_load USING (datafile_date)
    """


def _database_totals_sql(dataset: Dataset) -> str:
    return f"""
    SELECT datafile_date, count(*) AS row_count, count(DISTINCT id) AS players,
           coalesce(sum({AMOUNT_COLUMNS[dataset.name]}), 0)::DECIMAL(38,6) AS amount
    FROM ({records_sql(dataset)}) JOIN ({file_stats_sql(dataset)}) USING (datafile_date)
    WHERE outcome = 'loaded' AND {_IN_DATE_RANGE} GROUP BY ALL
    """


def _freshness_sql(dataset: Dataset) -> str:
    return f"""
    SELECT datafile_date, modified_time, min(processed_time) AS loaded_time, count(processed_time) AS table_rows,
           CASE WHEN modified_time IS NULL THEN 'no_file' WHEN table_rows = 0 THEN 'not_loaded'
                WHEN modified_time > loaded_time THEN 'stale' ELSE 'current' END AS status
    FROM (SELECT {_file_date_sql(dataset)} AS datafile_date, modified_time FROM landing_files)
    FULL JOIN {dataset.name} USING (datafile_date) WHERE datafile_date IS NOT NULL GROUP BY 1, 2
    """


def _catch_up_sql(dataset: Dataset) -> str:
    pending_days_filter = "datafile_date IN (SELECT datafile_date FROM days WHERE status IN ('stale', 'not_loaded'))"
    return f"""
    WITH days AS ({_freshness_sql(dataset)})
    SELECT datafile_date, if(status IN ('stale', 'not_loaded'), outcome, 'skipped') AS action,
           count(stored.datafile_date) AS rows_after,
           coalesce(sum({AMOUNT_COLUMNS[dataset.name]}), 0)::DECIMAL(38,6) AS amount_after
    FROM days LEFT JOIN ({file_stats_sql(dataset)}) USING (datafile_date)
    LEFT JOIN ({loaded_table_sql(dataset, pending_days_filter)}) stored USING (datafile_date) GROUP BY 1, 2
    """


def _reconciliation_sql(dataset: Dataset) -> str:
    columns = ", ".join(["datafile_date AS day", *dataset.columns])
    return f"""
    WITH filed AS (SELECT {columns} FROM ({records_sql(dataset)}) WHERE error IS NULL),
    kept AS (SELECT {columns} FROM {dataset.name}),
    missing AS MATERIALIZED (FROM filed EXCEPT ALL FROM kept),
    extra AS MATERIALIZED (FROM kept EXCEPT ALL FROM filed)
    SELECT datafile_date, file_rows, bad_lines, (SELECT count(*) FROM kept WHERE day = datafile_date) AS table_rows,
           (SELECT count(*) FROM missing WHERE day = datafile_date) AS missing_rows,
           (SELECT count(*) FROM extra WHERE day = datafile_date) AS extra_rows
    FROM ({file_stats_sql(dataset)})
    """


def _arrival_lags_sql(dataset: Dataset) -> str:
    file_date_expr = r"if(regexp_full_match(datafile_date, '\d{8}'), try_strptime(datafile_date, '%Y%m%d')::DATE, NULL)"
    return f"""
    SELECT ({file_date_expr} - {TIME_COLUMNS[dataset.name]}::DATE)::INT AS lag_days, count(*) AS row_count,
           if(lag_days IS NULL, NULL, sum(count(*)) OVER (ORDER BY lag_days))
               / sum(count(*)) OVER (PARTITION BY lag_days IS NULL) AS complete_share
    FROM {dataset.name} GROUP BY 1
    """


SPIN_RECORDS = records_sql(SPINS)
LOGIN_RECORDS = records_sql(LOGINS)
LOADED_SPINS = loaded_table_sql(SPINS)
LOADED_LOGINS = loaded_table_sql(LOGINS)
LOAD_OUTCOMES = _union_all_datasets(_load_outcomes_sql)
DATABASE_TOTALS = _union_all_datasets(_database_totals_sql)
DAY_FRESHNESS = _union_all_datasets(_freshness_sql)
CATCH_UP_OUTCOMES = _union_all_datasets(_catch_up_sql)
RECONCILIATION = _union_all_datasets(_reconciliation_sql)
ARRIVAL_LAGS = _union_all_datasets(_arrival_lags_sql)

AWARD_CHANGES = f"""
SELECT PlayerId, coalesce(a.ChipsAwarded, 0) AS ChipsAwarded, coalesce(a.DollarsAwarded, 0) AS DollarsAwarded,
       coalesce(a.ChipsAwarded, 0) - coalesce(b.ChipsAwarded, 0) AS chips_change
FROM ({awards_in_cents_sql(f"({LOADED_SPINS})")}) a FULL JOIN ({AWARDS_IN_CENTS}) b USING (PlayerId)
"""

REFRESHED_COHORT_REPORT = f"""
SELECT a.*, b.retention_D3 AS previous_retention_D3, b.ARPI_D7 AS previous_ARPI_D7
FROM ({row_weighted_report_sql(f"({LOADED_LOGINS})")}) a
LEFT JOIN ({ROW_WEIGHTED_REPORT}) b ON a.install_date IS NOT DISTINCT FROM b.install_date
"""

MERGED_LOGIN_DAYS = f"""
SELECT id, login_date::DATE AS login_day, install_date, revenue, datafile_date, source
FROM (SELECT *, 'stored' AS source FROM player_logins
      UNION ALL BY NAME SELECT *, 'file' AS source FROM ({LOGIN_RECORDS}))
WHERE id IS NOT NULL AND login_date IS NOT NULL AND datafile_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, login_day
    ORDER BY datafile_date DESC, source, revenue DESC NULLS LAST, install_date DESC NULLS LAST
) = 1
"""

JSON_PATH_PROFILE = f"""
WITH RECURSIVE lines AS (
    SELECT 'spin_lines' AS source, line_no, file_name, {_LINE_WITHOUT_BOM} AS line FROM spin_lines
    UNION ALL SELECT 'login_lines', line_no, file_name, {_LINE_WITHOUT_BOM} FROM login_lines
),
members AS (
    SELECT source, line_no, file_name, NULL::VARCHAR AS path, {_JSON_OBJECT} AS value FROM lines
    UNION ALL
    SELECT source, line_no, file_name, concat_ws('.', path, key), value -> ('$."' || key || '"')
    FROM (SELECT *, unnest(json_keys(value)) AS key FROM members)
)
SELECT source, path,
       CASE WHEN json_type(value) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(value))
            WHEN json_type(value) = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
       count(DISTINCT line_no) AS line_count, min(file_name) AS first_file, max(file_name) AS last_file
FROM members WHERE path IS NOT NULL GROUP BY ALL
"""

LOGIN_ANOMALIES = """
WITH marked AS (
    SELECT *, login_date::DATE AS day, install_date::DATE AS install_day,
           min(install_date::DATE) OVER (PARTITION BY id) AS first_install,
           row_number() OVER (PARTITION BY id, login_date::DATE ORDER BY datafile_date) AS copy
    FROM player_logins
)
SELECT datafile_date, count(*) AS row_count,
       count(*) FILTER (id IS NULL OR day IS NULL OR install_day IS NULL) AS incomplete,
       count(*) FILTER (revenue IS NULL OR revenue < 0) AS bad_revenue,
       count(*) FILTER (day < install_day) AS before_install,
       count(id) FILTER (install_day > first_install) AS later_install,
       count(id) FILTER (day IS NOT NULL AND copy > 1) AS repeats
FROM marked GROUP BY ALL
"""

AWARDS_AFTER_LOAD = f"""
WITH loaded AS MATERIALIZED ({LOADED_SPINS})
FROM (
    WITH spin_events AS (FROM loaded)
    SELECT a.*, max_total_win FROM ({AWARDS_IN_CENTS}) a LEFT JOIN ({BEST_CLOSED_SESSIONS}) ON id = PlayerId
)
"""

EXPORTED_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{dataset.name}' AS table_name, * FROM ({loaded_table_sql(dataset)})"
    for dataset in DATASETS
)
