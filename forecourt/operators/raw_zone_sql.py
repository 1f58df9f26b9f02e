"""Reference SQL (DuckDB) of the raw-zone scan, the flatten and the station-day rule.

Used by the tests to check the Spark jobs: each constant is a WITH prefix
over the input tables (registered as views under their names) that later
statements extend. The same rules as the Spark code, stated as SQL.
"""

NUMBER_SQL = r"""CASE WHEN regexp_matches(regexp_replace({x}, '^\s+|\s+$', '', 'g'),
  '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
  THEN TRY_CAST(regexp_replace({x}, '^\s+|\s+$', '', 'g') AS DOUBLE) END"""

VALID_STAMP_SQL = r"""(regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
  AND TRY_CAST(substr({x}, 1, 10) AS DATE) IS NOT NULL)"""

BRAND_SQL = """CASE WHEN {x} IS NOT NULL THEN array_to_string(list_transform(
  string_split(trim({x}, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') END"""

RAW_DOCS_SQL = """WITH raw_valid AS (
  SELECT path, modified_at, CASE WHEN json_valid(body) THEN body END AS v
  FROM raw_files WHERE trim(body, ' ') <> ''
),
raw_objects AS (
  SELECT path, modified_at, v AS body FROM raw_valid WHERE json_type(v) = 'OBJECT'
),
docs AS (
  SELECT path, modified_at, body,
         json_extract_string(body, '$.last_updated') AS last_updated,
         CASE WHEN json_type(json_extract(body, '$.stations')) = 'ARRAY'
              THEN CAST(json_extract(body, '$.stations') AS JSON[]) END AS stations
  FROM raw_objects
)"""

STATION_ELEMENTS_SQL = RAW_DOCS_SQL + """,
elems AS (
  SELECT path, last_updated, pos, st,
         CASE WHEN json_type(st) = 'OBJECT' THEN st END AS so
  FROM (SELECT path, last_updated,
               CAST(unnest(range(len(stations))) AS INTEGER) AS pos,
               unnest(stations) AS st
        FROM docs WHERE stations IS NOT NULL)
),
fields AS (
  SELECT path, pos, last_updated,
         (st IS NULL OR json_type(st) = 'NULL') AS station_null,
         so->>'site_id' AS site_id, so->>'brand' AS brand, so->>'address' AS address,
         so->>'postcode' AS postcode,
         CASE WHEN json_type(so->'location') = 'OBJECT' THEN so->'location'->>'latitude' END AS latitude_raw,
         CASE WHEN json_type(so->'location') = 'OBJECT' THEN so->'location'->>'longitude' END AS longitude_raw,
         CASE WHEN json_type(so->'prices') = 'OBJECT' THEN so->'prices' END AS prices
  FROM elems
)"""

PRICED_ROWS_SQL = STATION_ELEMENTS_SQL + """,
priced AS (
  SELECT CASE WHEN regexp_matches(path, '^.*?_[a-z]+_[a-z]+_[0-9]') THEN regexp_extract(path, '^(.*?)_[a-z]+_[a-z]+_[0-9]', 1)
              ELSE path END AS retailer,
         path, pos, brand AS brand_raw,
         last_updated, site_id, """ + BRAND_SQL.format(x="brand") + """ AS brand, address, postcode,
         """ + NUMBER_SQL.format(x="latitude_raw") + """ AS latitude,
         """ + NUMBER_SQL.format(x="longitude_raw") + """ AS longitude,
         """ + NUMBER_SQL.format(x="prices->>'B7'") + """ AS price_B7,
         """ + NUMBER_SQL.format(x="prices->>'E10'") + """ AS price_E10,
         """ + NUMBER_SQL.format(x="prices->>'E5'") + """ AS price_E5,
         """ + NUMBER_SQL.format(x="prices->>'SDV'") + """ AS price_SDV,
         CAST(substr(last_updated, 1, 10) AS DATE) AS last_updated_date,
         substr(last_updated, 12, 8) AS last_updated_time
  FROM fields
  WHERE """ + VALID_STAMP_SQL.format(x="last_updated") + """
)"""

STATION_DAYS_SQL = PRICED_ROWS_SQL + """,
sd_rows AS (
  SELECT *, max(last_updated) OVER (PARTITION BY retailer, site_id, last_updated_date) AS mx
  FROM priced WHERE site_id IS NOT NULL AND last_updated_date IS NOT NULL
),
station_days AS (
  SELECT retailer, site_id, last_updated_date, max(last_updated) AS last_updated,
         max(brand) AS brand, max(address) AS address, max(postcode) AS postcode,
         max(latitude) AS latitude, max(longitude) AS longitude,
         max(price_B7) AS price_B7, max(price_E10) AS price_E10,
         max(price_E5) AS price_E5, max(price_SDV) AS price_SDV
  FROM sd_rows WHERE last_updated = mx
  GROUP BY retailer, site_id, last_updated_date
)"""

STATION_DAY_VALUES_SQL = STATION_DAYS_SQL + """,
sdv AS (
  SELECT retailer, site_id, last_updated_date, brand, postcode, fuel, price FROM (
    SELECT *, 'B7' AS fuel, price_B7 AS price FROM station_days
    UNION ALL SELECT *, 'E10', price_E10 FROM station_days
    UNION ALL SELECT *, 'E5', price_E5 FROM station_days
    UNION ALL SELECT *, 'SDV', price_SDV FROM station_days)
  WHERE price IS NOT NULL
)"""

PRICED_COLUMNS_SQL = (
    "last_updated, site_id, brand, address, postcode, latitude, longitude, "
    "price_B7, price_E10, price_E5, price_SDV, last_updated_date, last_updated_time"
)

