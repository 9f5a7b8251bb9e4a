"""Shared DuckDB SQL fragments for the independent statements that check the jobs."""

# Bar time of the text column t: epoch nanoseconds (digits or float notation) or a date-time.
BAR_TS_SQL = r"""CASE
  WHEN regexp_full_match(trim(ts), '[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN
    CASE WHEN TRY_CAST(trim(ts) AS DECIMAL(38,9)) < 9223372036854775808
      THEN make_timestamp(CAST(CAST(trunc(TRY_CAST(trim(ts) AS DECIMAL(38,9))) AS HUGEINT) // 1000 AS BIGINT)) END
  WHEN regexp_full_match(trim(ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
    THEN TRY_CAST(trim(ts) AS TIMESTAMP)
END"""



def nan_null(x: str) -> str:
    """NaN as null; the text test also catches NaN bit patterns that isnan misses."""
    return f"CASE WHEN lower(CAST({x} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {x} END"


# Rows of a minute table with NaN as null, the parsed bar time and the class of each row.
def classified_cte(source: str = "minute_bars") -> str:
    """CTEs ``nn`` and ``classified`` over the minute table named ``source``."""
    return f"""
nn AS (
  SELECT symbol, line_no, ts,
    {nan_null('open')} AS open,
    {nan_null('high')} AS high,
    {nan_null('low')} AS low,
    {nan_null('close')} AS close,
    volume,
    {nan_null('amount')} AS amount,
    load_run
  FROM {source}
), classified AS (
  SELECT *, {BAR_TS_SQL} AS bar_ts,
    CASE
      WHEN coalesce(open = 0, false) OR coalesce(high = 0, false) OR coalesce(low = 0, false)
        OR coalesce(close = 0, false) OR coalesce(volume = 0, false) OR coalesce(amount = 0, false)
        THEN 'zero'
      WHEN coalesce(high < open, false) OR coalesce(high < close, false) OR coalesce(high < low, false)
        OR coalesce(low > open, false) OR coalesce(low > close, false) OR coalesce(volume < 0, false)
        THEN 'invalid'
      ELSE 'valid'
    END AS bar_class
  FROM nn
)"""


CLASSIFIED_BARS_CTE = classified_cte()


def round_sql(x: str) -> str:
    """Cents with exact halves to even after an eight-decimal snap."""
    return f"round_even(round_even(({x}) * 1e8, 0) / 1e6, 0) / 100"


# Daily bars with averages from the classified rows; the EMA is the direct weighted sum.
DAILY_FROM_CLASSIFIED_CTE = """
daily_raw AS (
  SELECT symbol, CAST(bar_ts AS DATE) AS trade_date,
    first(open ORDER BY bar_ts, line_no) FILTER (WHERE open IS NOT NULL) AS open,
    max(high) AS high, min(low) AS low,
    last(close ORDER BY bar_ts, line_no) FILTER (WHERE close IS NOT NULL) AS close,
    CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume
  FROM classified WHERE bar_class = 'valid' AND bar_ts IS NOT NULL
  GROUP BY 1, 2
), daily AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn
  FROM daily_raw
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
), smas AS (
  SELECT *,
    CASE WHEN rn >= 5 THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS s5,
    CASE WHEN rn >= 10 THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS s10,
    CASE WHEN rn >= 20 THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS s20,
    CASE WHEN rn >= 60 THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS s60
  FROM daily
), emas AS (
  SELECT a.symbol, a.trade_date,
    sum(pow(4.0/6, a.rn - b.rn) * b.close) / sum(pow(4.0/6, a.rn - b.rn)) AS e5,
    sum(pow(9.0/11, a.rn - b.rn) * b.close) / sum(pow(9.0/11, a.rn - b.rn)) AS e10,
    sum(pow(19.0/21, a.rn - b.rn) * b.close) / sum(pow(19.0/21, a.rn - b.rn)) AS e20,
    sum(pow(59.0/61, a.rn - b.rn) * b.close) / sum(pow(59.0/61, a.rn - b.rn)) AS e60
  FROM daily a JOIN daily b ON a.symbol = b.symbol AND b.rn <= a.rn
  GROUP BY 1, 2
), daily_bars AS (
  SELECT s.symbol, s.trade_date, s.open, s.high, s.low, s.close, s.volume,
    """ + ",\n    ".join(
    [round_sql(f"s.s{n}") + f" AS sma{n}" for n in (5, 10, 20, 60)]
    + [round_sql(f"e.e{n}") + f" AS ema{n}" for n in (5, 10, 20, 60)]
) + """
  FROM smas s JOIN emas e USING (symbol, trade_date)
)"""


# Rows of the current category document, one per (exchange, category).
CATEGORIES_CTE = r"""
doc AS (
  SELECT CAST(regexp_replace(regexp_replace(body, '//[^\n]*', '', 'g'), ',(\s*[}\]])', '\1', 'g') AS JSON) AS j
  FROM category_docs WHERE file_name = 'stock_category.json5'
), doc_ex AS (
  SELECT unnest(json_keys(j)) AS exchange, j FROM doc
), doc_cat AS (
  SELECT exchange, unnest(json_keys(json_extract(j, '$."' || exchange || '"'))) AS category, j FROM doc_ex
), categories AS (
  SELECT exchange, category,
    json_extract_string(j, '$."' || exchange || '"."' || category || '"') AS category_name
  FROM doc_cat
)"""

# union_listings and the tracked universe with its position.
UNIVERSE_CTE = CATEGORIES_CTE + r""", unioned AS (
  SELECT listing_id, exchange, kind, code, name, category, listing_seq,
    CAST(CASE WHEN kind = 'stock' AND exchange = 'TSE' THEN 0
              WHEN kind = 'stock' AND exchange = 'OTC' THEN 1
              WHEN kind = 'index' AND code = '001' THEN 2 END AS INTEGER) AS source_rank
  FROM listings
), excluded AS (
  SELECT DISTINCT exchange, category FROM categories WHERE category_name = '期權'
), universe AS (
  SELECT u.listing_id, u.exchange, u.kind, u.code, u.name, u.category, u.source_rank, u.listing_seq,
    row_number() OVER (ORDER BY u.code, u.source_rank, u.listing_seq, u.listing_id) AS position
  FROM unioned u
  WHERE u.source_rank = 2
     OR (u.source_rank IN (0, 1) AND regexp_full_match(u.code, '[0-9]+')
         AND NOT EXISTS (SELECT 1 FROM excluded e WHERE e.exchange = u.exchange AND e.category = u.category))
)"""


def batch_status_sql() -> str:
    """Status of a fetch_batches row; the first matching rule wins."""
    return """CASE
      WHEN NOT coalesce(len(open) = len(ts) AND len(high) = len(ts) AND len(low) = len(ts)
                        AND len(close) = len(ts) AND len(volume) = len(ts)
                        AND (amount IS NULL OR len(amount) = len(ts)), false) THEN 'unequal_lengths'
      WHEN len(ts) = 0 THEN 'empty'
      WHEN amount IS NULL THEN 'missing_column'
      ELSE 'ok' END"""


def unnest_sql(source: str) -> str:
    """Bars of the usable batches of ``source``, one per array position."""
    return f"""SELECT batch_id, run_id, symbol, i - 1 AS pos, ts[i] AS ts_nanos,
    make_timestamp(ts[i] // 1000) AS bar_ts,
    {nan_null('open[i]')} AS open, {nan_null('high[i]')} AS high, {nan_null('low[i]')} AS low,
    {nan_null('close[i]')} AS close, volume[i] AS volume, {nan_null('amount[i]')} AS amount
  FROM (SELECT *, unnest(range(1, len(ts) + 1)) AS i FROM {source}
        WHERE len(open) = len(ts) AND len(high) = len(ts) AND len(low) = len(ts)
          AND len(close) = len(ts) AND len(volume) = len(ts)
          AND (amount IS NULL OR len(amount) = len(ts)))"""


DEFAULT_RUN_SQL = """SELECT run_id, started_at FROM fetch_runs
  WHERE started_at >= TIMESTAMP '2026-12-17 00:00:00' ORDER BY started_at, run_id LIMIT 1"""


def run_cte(run_sql: str = DEFAULT_RUN_SQL, store: str = "minute_bars") -> str:
    """One run's plan of its tracked codes, chosen responses, selected bars and new lines."""
    return UNIVERSE_CTE + f""", run AS ({run_sql}
), marks AS (
  SELECT symbol, max(bar_ts) AS last_ts, max(line_no) AS max_line_no, count(*) AS lines
  FROM (SELECT symbol, line_no, {BAR_TS_SQL} AS bar_ts FROM {store}) GROUP BY symbol
), resumed AS (
  SELECT c.code AS symbol, m.last_ts, m.max_line_no,
    coalesce(CAST(CAST(m.last_ts AS DATE) + 1 AS TIMESTAMP) + INTERVAL 8 HOUR, TIMESTAMP '2018-12-07 00:00:00') AS resume_at
  FROM (SELECT DISTINCT code FROM universe) c LEFT JOIN marks m ON m.symbol = c.code
), plan AS (
  SELECT symbol, CAST(resume_at AS DATE) AS start_date, CAST((SELECT started_at FROM run) AS DATE) AS end_date,
    CASE WHEN last_ts IS NULL THEN 'full' WHEN resume_at >= (SELECT started_at FROM run) THEN 'skip'
         ELSE 'append' END AS action,
    max_line_no
  FROM resumed
), statused AS (
  SELECT *, {batch_status_sql()} AS status FROM fetch_batches
), chosen AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY received_at, batch_id) AS r
    FROM statused WHERE status = 'ok' AND run_id = (SELECT run_id FROM run)
  ) WHERE r = 1
), chosen_bars AS ({unnest_sql('chosen')}
), selected AS (
  SELECT b.*, p.action, p.max_line_no FROM chosen_bars b JOIN plan p USING (symbol)
  WHERE p.action <> 'skip' AND CAST(b.bar_ts AS DATE) BETWEEN p.start_date AND p.end_date
), new_lines AS (
  SELECT symbol,
    CASE WHEN action = 'append' THEN coalesce(max_line_no, 1) ELSE 1 END
      + row_number() OVER (PARTITION BY symbol ORDER BY bar_ts, pos, batch_id) AS line_no,
    CAST(ts_nanos AS VARCHAR) AS ts, open, high, low, close, volume, amount,
    (SELECT run_id FROM run) AS load_run, action
  FROM selected
), updated AS (
  SELECT symbol, line_no, ts, open, high, low, close, volume, amount, load_run FROM {store}
  WHERE symbol NOT IN (SELECT symbol FROM new_lines WHERE action = 'full')
  UNION ALL
  SELECT symbol, line_no, ts, open, high, low, close, volume, amount, load_run FROM new_lines
)"""


RUN_CTE = run_cte()


_NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Lines of minute files bound to their header, with the problem flag of each data line.
MINUTE_FILE_LINES_CTE = r"""
mf_lines AS (
  SELECT file_name, line_no,
    regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS line,
    CASE WHEN suffix(file_name, '_min.csv') THEN left(file_name, length(file_name) - 8) END AS symbol
  FROM minute_files
), mf_headers AS (
  SELECT file_name, string_split(line, ',') AS header FROM mf_lines WHERE line_no = 1 AND symbol IS NOT NULL
), mf_data AS (
  SELECT l.file_name, l.symbol, l.line_no, string_split(l.line, ',') AS fields, h.header
  FROM mf_lines l LEFT JOIN mf_headers h USING (file_name)
  WHERE l.line_no > 1 AND l.symbol IS NOT NULL
), mf_bound AS (
  SELECT *,
""" + ",\n".join(
    f"    CASE WHEN coalesce(list_position(header, '{h}'), 0) > 0 THEN fields[list_position(header, '{h}')] END AS f_{h}"
    for h in ("ts", "Open", "High", "Low", "Close", "Volume", "Amount")
) + r"""
  FROM mf_data
), mf_flagged AS (
  SELECT *, coalesce(
    len(fields) <> len(header)
""" + "".join(
    f"    OR (coalesce(f_{h} <> '', false) AND NOT coalesce(regexp_full_match(f_{h}, '{_NUMBER_RE}'), false))\n"
    for h in ("Open", "High", "Low", "Close", "Amount")
) + f"""    OR (coalesce(f_Volume <> '', false) AND NOT coalesce(regexp_full_match(f_Volume, '{_NUMBER_RE}')
          AND TRY_CAST(f_Volume AS DOUBLE) = floor(TRY_CAST(f_Volume AS DOUBLE))
          AND abs(TRY_CAST(f_Volume AS DOUBLE)) < 9.2e18, false))
    OR (list_contains(header, 'ts') AND ({BAR_TS_SQL.replace('trim(ts)', 'trim(f_ts)')}) IS NULL),
    true) AS bad
  FROM mf_bound
), mf_corrupt AS (
  SELECT symbol, count(*) FILTER (WHERE bad) AS bad_lines, min(line_no) FILTER (WHERE bad) AS first_bad_line
  FROM mf_flagged GROUP BY symbol, file_name
  HAVING count(*) FILTER (WHERE bad) > 0 OR NOT coalesce(bool_or(list_contains(header, 'ts')), false)
), scanned AS (
  SELECT symbol, line_no, nullif(f_ts, '') AS ts,
    TRY_CAST(nullif(f_Open, '') AS DOUBLE) AS open, TRY_CAST(nullif(f_High, '') AS DOUBLE) AS high,
    TRY_CAST(nullif(f_Low, '') AS DOUBLE) AS low, TRY_CAST(nullif(f_Close, '') AS DOUBLE) AS close,
    CAST(TRY_CAST(nullif(f_Volume, '') AS DOUBLE) AS BIGINT) AS volume,
    TRY_CAST(nullif(f_Amount, '') AS DOUBLE) AS amount,
    CAST(NULL AS BIGINT) AS load_run
  FROM mf_bound WHERE symbol NOT IN (SELECT symbol FROM mf_corrupt)
)"""
