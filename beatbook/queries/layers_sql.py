"""Reference implementation of the mart's layers as DuckDB CTEs over the source tables.

The ``*_SQL`` constant beside each query builds on these CTEs to define its expected output, which the tests
compare with the Spark job's. The SQL favours readability over scalability. Surrogate keys are omitted because
their values are arbitrary.
"""

from __future__ import annotations

import re

CRIME_FIELDS = """crime_id, report_date, crime_type, station_id, station_name, region_id, region_name, crime_location,
    lead_officer_id, officer_name, close_date, crime_status, escalated_flag, crime_severity, source_system"""

VIEW_FIELDS = """region_name, area, station_name AS city, station_name, year, month, crime_type_name, crime_status,
    total_crime, resolved_crime, unresolved_crime, escalated_flag, crime_severity"""

NORMALISED_STATUS = "nullif(lower(trim(crime_status, ' ')), '')"

SEVERITY_SCORE = "CASE lower(severity_level) WHEN 'high' THEN 3 WHEN 'medium' THEN 2 WHEN 'low' THEN 1 ELSE 0 END"

# Maps each PRCS crime type to a severity level.
_TYPE_SEVERITY = """CASE WHEN crime_type IN ('Violent Crime', 'Robbery', 'Burglary') THEN 'High'
    WHEN crime_type IN ('Drugs Offence', 'Car theft') THEN 'Medium'
    WHEN crime_type IN ('Fraud', 'Forgery', 'Drunk and DisOrder') THEN 'Low' ELSE 'Unknown' END"""

# Derives a Wales crime's severity level from its most severe offence.
_OFFENCE_SEVERITY = """CASE
    WHEN crime_id IN (SELECT crime_id FROM wales_offence WHERE offence_type IN ('Robbery', 'Murder')) THEN 'HIGH'
    WHEN crime_id IN (SELECT crime_id FROM wales_offence WHERE offence_type IN ('Assault', 'Burglary')) THEN 'MEDIUM'
    ELSE 'LOW' END"""


def title_case_sql(expr: str) -> str:
    """Return a SQL expression that converts ``expr`` to title case."""
    tokens = rf"regexp_extract_all({expr}, '[\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+')"
    return f"array_to_string(list_transform({tokens}, lambda piece: upper(piece[1]) || lower(piece[2:])), '')"


def _with_severity_sql(relation: str) -> str:
    return f"""
        SELECT *, if(crime_status = 'ESCALATE', 'Y', 'N') AS escalated_flag,
            if(source_system = 'PRCS', {_TYPE_SEVERITY}, {_OFFENCE_SEVERITY}) AS crime_severity
        FROM {relation}"""


def _judged(relation: str) -> str:
    return f"""
        SELECT *, crime_type IS NULL AS missing_type,
            coalesce({NORMALISED_STATUS} = 'closed' AND close_date IS NULL, false) AS closed_undated,
            coalesce(close_date < report_date, false) AS closed_before_report,
            coalesce(contains(region_name, ','), false) AS comma_in_region,
            CASE WHEN missing_type OR closed_undated OR closed_before_report OR comma_in_region THEN 'bad'
                WHEN {NORMALISED_STATUS} IS NULL OR region_name IS NULL OR (close_date IS NOT NULL AND report_date IS NULL)
                THEN 'unclassified' ELSE 'good' END AS route
        FROM {relation}"""


def _seeded_hash_sql(salt: str) -> str:
    return (
        f"('0x' || md5('42|{salt}|' || source_system || '|' || crime_id)[1:8])::BIGINT"
    )


def _repair_sql(relation: str) -> str:
    bucket = f"{_seeded_hash_sql('type')} % 10000"
    return f"""
        SELECT * REPLACE (
            if(closed_before_report, close_date, report_date) AS report_date,
            CASE WHEN closed_before_report THEN report_date
                WHEN closed_undated THEN report_date + to_days(({_seeded_hash_sql("close")} % 29 + 1)::INT)
                ELSE close_date END AS close_date,
            CASE WHEN crime_type IS NOT NULL THEN crime_type WHEN {bucket} < 2000 THEN 'DRUNK AND DRIVE'
                WHEN {bucket} < 5200 THEN 'Armed robbery' WHEN {bucket} < 8080 THEN 'Blackmail'
                WHEN {bucket} < 9616 THEN 'Forgery' ELSE 'Kidnapping' END AS crime_type,
            nullif(replace(region_name, ',', ''), '') AS region_name)
        FROM {relation}"""


def _format_names_sql(relation: str) -> str:
    exprs = ", ".join(
        f"{title_case_sql(c)} AS {c}"
        for c in ("crime_type", "station_name", "region_name", "officer_name")
    )
    return f"SELECT * REPLACE ({exprs}) FROM {relation} WHERE route != 'unclassified'"


def _dimension_labels_sql(relation: str) -> str:
    return f"""
        SELECT source_system AS data_source, region_id, region_name, crime_location AS area, station_id, station_name,
            year(report_date)::INT AS year, month(report_date)::INT AS month, day(report_date)::INT AS day,
            crime_type AS crime_type_name, crime_severity AS severity_level, crime_status
        FROM {relation}"""


def _aggregate_fact_sql(relation: str) -> str:
    return f"""
        SELECT *, if({NORMALISED_STATUS} = 'closed', total_crime, 0) AS resolved_crime,
            if({NORMALISED_STATUS} != 'closed', total_crime, 0) AS unresolved_crime,
            ({SEVERITY_SCORE} = 3 AND unresolved_crime > 0)::INT AS escalated_flag, {SEVERITY_SCORE} AS crime_severity
        FROM (SELECT *, count(*) AS total_crime FROM {relation} GROUP BY ALL)"""


# CTEs in dependency order: each layer may reference only those defined before it.
LAYERS_SQL = {
    "prcs_rows": """
        SELECT 'PRCS' AS source_system, reported_crime_id AS crime_id, date_reported AS report_date,
            nullif(crime_type_desc, '') AS crime_type, station_id, nullif(station_name, '') AS station_name,
            area_id AS region_id, nullif(area_name, '') AS region_name, nullif(crime_postcode, '') AS crime_location,
            max(emp_id) AS lead_officer_id, max(nullif(emp_name, '')) AS officer_name, date_closed AS close_date,
            nullif(crime_status, '') AS crime_status
        FROM (SELECT DISTINCT * FROM pl_reported_crime)
        JOIN pl_crime_type ON fk1_crime_type_id = crime_type_id
        JOIN pl_station ON fk2_station_id = station_id
        JOIN pl_area ON fk1_area_id = area_id
        LEFT JOIN (pl_work_allocation JOIN pl_police_employee ON lead_police_officer = emp_id)
            ON s_reported_crime_id = reported_crime_id
        GROUP BY ALL""",
    "wales_rows": """
        SELECT DISTINCT 'PS_WALES' AS source_system, crime_id, reported_date AS report_date,
            nullif(crime_name, '') AS crime_type, place.location_id AS station_id,
            nullif(city_name, '') AS station_name, wales_region.region_id, nullif(region_name, '') AS region_name,
            nullif(post_code, '') AS crime_location, police_id AS lead_officer_id,
            concat(first_name, ' ', middle_name, ' ', last_name) AS officer_name,
            closed_date AS close_date, nullif(crime_status, '') AS crime_status
        FROM wales_crime_register AS crime
        LEFT JOIN wales_location AS place ON crime.location_id = place.location_id
        LEFT JOIN wales_region ON place.region_id = wales_region.region_id
        LEFT JOIN wales_officer ON police_id = officer_id""",
    "staged_rows": f"SELECT {CRIME_FIELDS} FROM ({_with_severity_sql('(FROM prcs_rows UNION ALL FROM wales_rows)')})",
    "judged_rows": _judged("staged_rows"),
    "repaired_rows": _repair_sql("judged_rows"),
    "formatted_rows": _format_names_sql("repaired_rows"),
    "clean_rows": f"SELECT {CRIME_FIELDS} FROM formatted_rows",
    "labelled_rows": _dimension_labels_sql("clean_rows"),
    "fact_groups": _aggregate_fact_sql("labelled_rows"),
    "update_rows": """
        SELECT DISTINCT * REPLACE (
            nullif(crime_type, '') AS crime_type, nullif(station_name, '') AS station_name,
            nullif(region_name, '') AS region_name, nullif(crime_location, '') AS crime_location,
            nullif(officer_name, '') AS officer_name, nullif(crime_status, '') AS crime_status)
        FROM crime_updates""",
    "repaired_updates": _repair_sql(f"({_judged('update_rows')})"),
    "newest_updates": """
        FROM update_rows
        WINDOW crime AS (PARTITION BY source_system, crime_id ORDER BY changed_at DESC, update_id DESC)
        QUALIFY row_number() OVER crime = 1""",
    "restaged_rows": f"""
        SELECT {CRIME_FIELDS}, if(was_staged, 'updated', 'inserted') AS action
        FROM ({_with_severity_sql("newest_updates")})
        LEFT JOIN (SELECT source_system, crime_id, true AS was_staged FROM staged_rows) USING (source_system, crime_id)
        UNION ALL
        SELECT *, 'kept' FROM staged_rows ANTI JOIN newest_updates USING (source_system, crime_id)""",
    "rejudged_rows": _judged("restaged_rows"),
    "mended_rows": _repair_sql("rejudged_rows"),
    "offered_rows": f"SELECT {CRIME_FIELDS} FROM ({_format_names_sql('mended_rows')})",
    "recleaned_rows": """
        SELECT offer.*, CASE WHEN held.crime_id IS NULL THEN 'inserted'
            WHEN offer IS DISTINCT FROM held THEN 'changed' ELSE 'unchanged' END AS action
        FROM offered_rows AS offer
        LEFT JOIN clean_rows AS held ON offer.source_system = held.source_system AND offer.crime_id = held.crime_id
        UNION ALL
        SELECT *, 'unchanged' FROM clean_rows ANTI JOIN offered_rows USING (source_system, crime_id)""",
    "relabelled_rows": _dimension_labels_sql("recleaned_rows"),
    "updated_fact_groups": _aggregate_fact_sql("relabelled_rows"),
    "listed_stations": f"""
        SELECT source_system, station_id, {title_case_sql("nullif(station_name, '')")} AS station_name, region_id
        FROM (
            SELECT 'PRCS' AS source_system, station_id, station_name, fk1_area_id AS region_id FROM pl_station
            UNION ALL SELECT 'PS_WALES', location_id, city_name, region_id FROM wales_location)""",
    "station_sightings": f"""
        SELECT source_system, station_id, {title_case_sql("station_name")} AS station_name, region_id, changed_at
        FROM update_rows WHERE station_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY source_system, station_id, changed_at ORDER BY update_id DESC) = 1
        UNION ALL SELECT *, NULL FROM listed_stations""",
    "station_versions": """
        SELECT source_system, station_id, (row_number() OVER station)::INT AS version, station_name, region_id,
            changed_at AS valid_from, lead(changed_at) OVER station AS valid_to, valid_to IS NULL AS is_current
        FROM (
            FROM station_sightings
            WINDOW seen AS (PARTITION BY source_system, station_id ORDER BY changed_at NULLS FIRST)
            QUALIFY row_number() OVER seen = 1 OR station_name IS DISTINCT FROM lag(station_name) OVER seen
                OR region_id IS DISTINCT FROM lag(region_id) OVER seen)
        WINDOW station AS (PARTITION BY source_system, station_id ORDER BY changed_at NULLS FIRST)""",
}


def _later_export_sql(layer: str) -> str:
    table_pattern = "pl_reported_crime|pl_work_allocation|wales_crime_register|wales_offence|prcs_rows|wales_rows"
    return re.sub(rf"\b({table_pattern})\b", r"later_\1", LAYERS_SQL[layer])


# Layers for the second export (as of 1 October 2025), loaded into the mart after the full change feed.
LAYERS_SQL |= {
    **{
        f"later_{layer}": _later_export_sql(layer)
        for layer in ("prcs_rows", "wales_rows", "staged_rows")
    },
    "accepted_rows": """
        FROM later_staged_rows
        ANTI JOIN (FROM crime_updates WHERE changed_at > TIMESTAMP '2025-10-01') USING (source_system, crime_id)""",
    "judged_accepted": _judged("accepted_rows"),
    "repaired_accepted": _repair_sql("judged_accepted"),
    "clean_accepted": f"SELECT {CRIME_FIELDS} FROM ({_format_names_sql('repaired_accepted')})",
    "reloaded_rows": f"""
        FROM clean_accepted
        UNION ALL SELECT {CRIME_FIELDS} FROM recleaned_rows ANTI JOIN clean_accepted USING (source_system, crime_id)""",
    "labelled_reloaded": _dimension_labels_sql("reloaded_rows"),
    "reloaded_fact_groups": _aggregate_fact_sql("labelled_reloaded"),
}


def with_layer_ctes(query: str) -> str:
    """Prepend the CTEs that ``query`` depends on, directly or transitively, so it runs on the source tables alone."""
    ctes, search_text = [], query
    for name, body in reversed(LAYERS_SQL.items()):
        if re.search(rf"\b{name}\b", search_text):
            ctes.append(f"{name} AS ({body})")
            search_text += f" {body}"
    return (
        f"WITH {', '.join(reversed(ctes))} SELECT * FROM ({query})" if ctes else query
    )
