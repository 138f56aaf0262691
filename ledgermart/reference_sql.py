"""Reference SQL (DuckDB dialect) stating what each job returns, over views
named bank_clients, accounts, operations and currency_rates.

The SQL states every measure on its own: each is a separate
query with its own rate join and two rounding stages, and measures are put
together with outer joins. It is deliberately independent of the Spark plans
in this package, which compute all measures in a single pass; the tests run
both and compare.
"""

from __future__ import annotations

from ledgermart.functions.masks import FOOD_MASKS, VEHICLE_MASKS

_PLAIN = r"-?([0-9]+\.?[0-9]*|\.[0-9]+)"


def _parse(col: str, scale: int) -> str:
    text = f"replace(trim({col}), ',', '.')"
    return (f"CASE WHEN regexp_full_match({text}, '{_PLAIN}') "
            f"THEN TRY_CAST({text} AS DECIMAL(18,{scale})) END")


def _any_like(masks) -> str:
    return "(" + " OR ".join(f"Comment LIKE '{m}'" for m in masks) + ")"


VEHICLE_MATCH = _any_like(VEHICLE_MASKS)
FOOD_MATCH = _any_like(FOOD_MASKS)

# Priced postings under the newest-rate rule, with the individual-payee set.
PRICED = f"""
ops AS (
  SELECT AccountDb, AccountCR, DateOp, Amount AS AmountText, {_parse('Amount', 2)} AS Amount,
         Currency, Comment
  FROM operations),
rates AS (
  SELECT Currency, RateDate, {_parse('Rate', 6)} AS Rate FROM currency_rates),
newest AS (
  SELECT Currency, max(RateDate) AS RateDate FROM currency_rates
  WHERE Currency IS NOT NULL GROUP BY Currency),
current_rates AS (
  SELECT r.Currency, r.RateDate, r.Rate FROM rates r
  JOIN newest n ON r.Currency = n.Currency AND r.RateDate = n.RateDate),
priced AS (
  SELECT o.AccountDb, o.AccountCR, o.DateOp, o.Amount, o.Currency, o.Comment,
         c.RateDate, c.Rate, CAST(o.Amount AS DECIMAL(26,2)) * c.Rate AS value
  FROM ops o JOIN current_rates c ON o.Currency = c.Currency AND c.RateDate <= o.DateOp),
individual_accounts AS (
  SELECT DISTINCT a.AccountId FROM accounts a
  WHERE a.ClientId IN (SELECT ClientId FROM bank_clients WHERE Type = 'Ф'))
"""


def _measure(name: str, side: str, where: str) -> str:
    return f"""
{name}_m AS (
  SELECT AccountId, CutoffDt, round(sum(sub), 2) AS {name} FROM (
    SELECT {side} AS AccountId, DateOp AS CutoffDt, round(sum(value), 2) AS sub
    FROM priced WHERE {side} IS NOT NULL AND ({where})
    GROUP BY {side}, DateOp, Currency, Rate) s
  GROUP BY AccountId, CutoffDt)"""


MEASURE_CTES = {
    "PaymentAmt": _measure("PaymentAmt", "AccountDb", "TRUE"),
    "EnrollementAmt": _measure("EnrollementAmt", "AccountCR", "TRUE"),
    "TaxAmt": _measure("TaxAmt", "AccountDb", "AccountCR = 40702"),
    "ClearAmt": _measure("ClearAmt", "AccountCR", "AccountDb = 40802"),
    "CarsAmt": _measure("CarsAmt", "AccountDb", f"Comment IS NOT NULL AND NOT {VEHICLE_MATCH}"),
    "FoodAmt": _measure("FoodAmt", "AccountCR", FOOD_MATCH),
    "FLAmt": _measure("FLAmt", "AccountDb",
                      "AccountCR IN (SELECT AccountId FROM individual_accounts)"),
}
ALL_MEASURES = ",".join(MEASURE_CTES.values())


def _single_measure(name: str) -> str:
    return (f"WITH {PRICED}, {MEASURE_CTES[name]} "
            f"SELECT AccountId, CutoffDt, CAST({name} AS DOUBLE) AS {name} FROM {name}_m")


PAYMENT_AMT = _single_measure("PaymentAmt")
ENROLLEMENT_AMT = _single_measure("EnrollementAmt")
TAX_AMT = _single_measure("TaxAmt")
CLEAR_AMT = _single_measure("ClearAmt")
CARS_AMT = _single_measure("CarsAmt")
FOOD_AMT = _single_measure("FoodAmt")
FL_AMT = _single_measure("FLAmt")

# Debit side: payment keys carry the other debit measures by full outer joins.
DEBIT_SIDE = """
debit AS (
  SELECT COALESCE(p.AccountId, t.AccountId, c.AccountId, f.AccountId) AS AccountId,
         COALESCE(p.CutoffDt, t.CutoffDt, c.CutoffDt, f.CutoffDt) AS CutoffDt,
         p.PaymentAmt, t.TaxAmt, c.CarsAmt, f.FLAmt
  FROM PaymentAmt_m p
  FULL JOIN TaxAmt_m t ON p.AccountId = t.AccountId AND p.CutoffDt = t.CutoffDt
  FULL JOIN CarsAmt_m c ON COALESCE(p.AccountId, t.AccountId) = c.AccountId
                       AND COALESCE(p.CutoffDt, t.CutoffDt) = c.CutoffDt
  FULL JOIN FLAmt_m f ON COALESCE(p.AccountId, t.AccountId, c.AccountId) = f.AccountId
                     AND COALESCE(p.CutoffDt, t.CutoffDt, c.CutoffDt) = f.CutoffDt),
credit AS (
  SELECT COALESCE(e.AccountId, c.AccountId, f.AccountId) AS AccountId,
         COALESCE(e.CutoffDt, c.CutoffDt, f.CutoffDt) AS CutoffDt,
         e.EnrollementAmt, c.ClearAmt, f.FoodAmt
  FROM EnrollementAmt_m e
  FULL JOIN ClearAmt_m c ON e.AccountId = c.AccountId AND e.CutoffDt = c.CutoffDt
  FULL JOIN FoodAmt_m f ON COALESCE(e.AccountId, c.AccountId) = f.AccountId
                       AND COALESCE(e.CutoffDt, c.CutoffDt) = f.CutoffDt),
owners AS (SELECT DISTINCT AccountId, ClientId FROM accounts WHERE AccountId IS NOT NULL),
debit_owned AS (SELECT d.*, o.ClientId FROM debit d JOIN owners o ON d.AccountId = o.AccountId),
credit_owned AS (SELECT c.*, o.ClientId FROM credit c JOIN owners o ON c.AccountId = o.AccountId),
payments AS (
  SELECT COALESCE(d.AccountId, c.AccountId) AS AccountId,
         COALESCE(d.ClientId, c.ClientId) AS ClientId,
         d.PaymentAmt, c.EnrollementAmt, d.TaxAmt, c.ClearAmt, d.CarsAmt, c.FoodAmt, d.FLAmt,
         COALESCE(d.CutoffDt, c.CutoffDt) AS CutoffDt
  FROM debit_owned d FULL JOIN credit_owned c
    ON d.AccountId = c.AccountId AND d.CutoffDt = c.CutoffDt
   AND d.ClientId IS NOT DISTINCT FROM c.ClientId)
"""

_PAYMENTS_WITH = f"WITH {PRICED}, {ALL_MEASURES}, {DEBIT_SIDE}"

MERGE_DEBIT_MEASURES = (
    f"{_PAYMENTS_WITH} SELECT AccountId, CutoffDt, CAST(PaymentAmt AS DOUBLE) AS PaymentAmt, "
    "CAST(TaxAmt AS DOUBLE) AS TaxAmt, CAST(CarsAmt AS DOUBLE) AS CarsAmt, "
    "CAST(FLAmt AS DOUBLE) AS FLAmt FROM debit")

MERGE_CREDIT_MEASURES = (
    f"{_PAYMENTS_WITH} SELECT AccountId, CutoffDt, CAST(EnrollementAmt AS DOUBLE) AS "
    "EnrollementAmt, CAST(ClearAmt AS DOUBLE) AS ClearAmt, CAST(FoodAmt AS DOUBLE) AS FoodAmt "
    "FROM credit")

ATTACH_ACCOUNT_OWNER = (
    f"{_PAYMENTS_WITH} SELECT AccountId, ClientId, CutoffDt, CAST(PaymentAmt AS DOUBLE) AS "
    "PaymentAmt, CAST(TaxAmt AS DOUBLE) AS TaxAmt, CAST(CarsAmt AS DOUBLE) AS CarsAmt, "
    "CAST(FLAmt AS DOUBLE) AS FLAmt FROM debit_owned")

_MEASURES_DOUBLE = ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in (
    "PaymentAmt", "EnrollementAmt", "TaxAmt", "ClearAmt", "CarsAmt", "FoodAmt", "FLAmt"))

MART_CORPORATE_PAYMENTS = (
    f"{_PAYMENTS_WITH} SELECT AccountId, ClientId, {_MEASURES_DOUBLE}, CutoffDt FROM payments")

MERGE_DEBIT_CREDIT = (
    f"{_PAYMENTS_WITH} SELECT AccountId, ClientId, CutoffDt, CAST(PaymentAmt AS DOUBLE) AS "
    "PaymentAmt, CAST(TaxAmt AS DOUBLE) AS TaxAmt, CAST(CarsAmt AS DOUBLE) AS CarsAmt, "
    "CAST(FLAmt AS DOUBLE) AS FLAmt, CAST(EnrollementAmt AS DOUBLE) AS EnrollementAmt, "
    "CAST(ClearAmt AS DOUBLE) AS ClearAmt, CAST(FoodAmt AS DOUBLE) AS FoodAmt FROM payments")

NULL_SAFE_TOTAL = (
    f"{_PAYMENTS_WITH} SELECT AccountId, ClientId, CutoffDt, CAST(COALESCE(PaymentAmt, 0) + "
    "COALESCE(EnrollementAmt, 0) AS DOUBLE) AS TotalAmt FROM payments")

_ACCOUNT_MART = """,
account_mart AS (
  SELECT p.AccountId, a.AccountNum, a.DateOpen, p.ClientId, c.ClientName,
         COALESCE(p.PaymentAmt, 0) + COALESCE(p.EnrollementAmt, 0) AS TotalAmt,
         p.PaymentAmt, p.EnrollementAmt, p.CutoffDt
  FROM payments p
  JOIN (SELECT DISTINCT ClientId, ClientName FROM bank_clients) c ON p.ClientId = c.ClientId
  JOIN (SELECT DISTINCT AccountId, ClientId, AccountNum, DateOpen FROM accounts) a
    ON p.AccountId = a.AccountId AND p.ClientId = a.ClientId),
rollup AS (
  SELECT ClientId, CutoffDt, sum(TotalAmt) AS TotalAmt FROM (
    SELECT DISTINCT AccountId, ClientId, CutoffDt, TotalAmt FROM account_mart) d
  GROUP BY ClientId, CutoffDt),
info_mart AS (
  SELECT r.ClientId, c.ClientName, c.Type, c.Form, c.RegisterDate, r.TotalAmt, r.CutoffDt
  FROM rollup r
  JOIN (SELECT DISTINCT ClientId, ClientName, Type, Form, RegisterDate FROM bank_clients) c
    ON r.ClientId = c.ClientId)
"""

_MARTS_WITH = _PAYMENTS_WITH + _ACCOUNT_MART

MART_CORPORATE_ACCOUNT = (
    f"{_MARTS_WITH} SELECT AccountId, AccountNum, DateOpen, ClientId, ClientName, "
    "CAST(TotalAmt AS DOUBLE) AS TotalAmt, CutoffDt FROM account_mart")

ENRICH_ACCOUNT_CLIENT = (
    f"{_MARTS_WITH} SELECT AccountId, AccountNum, DateOpen, ClientId, ClientName, "
    "CAST(PaymentAmt AS DOUBLE) AS PaymentAmt, CAST(EnrollementAmt AS DOUBLE) AS "
    "EnrollementAmt, CutoffDt FROM account_mart")

CLIENT_DAY_ROLLUP = (
    f"{_MARTS_WITH} SELECT ClientId, CutoffDt, CAST(TotalAmt AS DOUBLE) AS TotalAmt FROM rollup")

MART_CORPORATE_INFO = (
    f"{_MARTS_WITH} SELECT ClientId, ClientName, Type, Form, RegisterDate, "
    "CAST(TotalAmt AS DOUBLE) AS TotalAmt, CutoffDt FROM info_mart")

ENRICH_CLIENT_ATTRIBUTES = MART_CORPORATE_INFO

SORT_MART = (
    f"{_MARTS_WITH} SELECT CAST(row_number() OVER (ORDER BY ClientId NULLS FIRST, "
    "CutoffDt NULLS FIRST, ClientName NULLS FIRST, Type NULLS FIRST, Form NULLS FIRST, "
    "RegisterDate NULLS FIRST) AS BIGINT) AS row_no, ClientId, ClientName, Type, Form, "
    "RegisterDate, CAST(TotalAmt AS DOUBLE) AS TotalAmt, CutoffDt FROM info_mart")

TOP_CLIENTS_BY_DAY = (
    f"{_MARTS_WITH} SELECT CutoffDt, CAST(rank AS INTEGER) AS rank, ClientId, "
    "CAST(TotalAmt AS DOUBLE) AS TotalAmt FROM (SELECT *, row_number() OVER (PARTITION BY "
    "CutoffDt ORDER BY TotalAmt DESC, ClientId) AS rank FROM rollup) WHERE rank <= 10")

MONTHLY_ACCOUNT_TURNOVER = (
    f"{_PAYMENTS_WITH} SELECT AccountId, ClientId, CAST(date_trunc('month', CutoffDt) AS DATE) "
    "AS month, CAST(sum(PaymentAmt) AS DOUBLE) AS PaymentAmt, CAST(sum(EnrollementAmt) AS "
    "DOUBLE) AS EnrollementAmt, count(*) AS active_days FROM payments GROUP BY 1, 2, 3")

RECONCILE_ACCOUNT_AND_CLIENT_TOTALS = (
    f"{_MARTS_WITH} SELECT COALESCE(a.ClientId, c.ClientId) AS ClientId, "
    "COALESCE(a.CutoffDt, c.CutoffDt) AS CutoffDt, CAST(a.t AS DOUBLE) AS account_total, "
    "CAST(c.t AS DOUBLE) AS client_total, CAST(c.t - a.t AS DOUBLE) AS difference FROM "
    "(SELECT ClientId, CutoffDt, sum(TotalAmt) AS t FROM (SELECT DISTINCT ClientId, AccountId, "
    "CutoffDt, TotalAmt FROM account_mart) GROUP BY 1, 2) a FULL JOIN "
    "(SELECT ClientId, CutoffDt, max(TotalAmt) AS t FROM info_mart GROUP BY 1, 2) c "
    "ON a.ClientId = c.ClientId AND a.CutoffDt = c.CutoffDt")

RECONCILE_LEDGER_TO_MARTS = (
    f"{_PAYMENTS_WITH} SELECT l.CutoffDt, l.n AS priced_postings, CAST(l.v AS DOUBLE) AS "
    "priced_value, CAST(COALESCE(m.p, 0) AS DOUBLE) AS mart_payment, CAST(l.u AS DOUBLE) AS "
    "unbooked_value FROM (SELECT DateOp AS CutoffDt, count(*) AS n, sum(value) AS v, "
    "COALESCE(sum(CASE WHEN AccountDb IS NULL OR AccountDb NOT IN (SELECT AccountId FROM "
    "accounts WHERE AccountId IS NOT NULL) THEN value END), 0) AS u FROM priced GROUP BY "
    "DateOp) l LEFT JOIN (SELECT CutoffDt, sum(PaymentAmt) AS p FROM (SELECT DISTINCT "
    "AccountId, CutoffDt, PaymentAmt FROM payments) GROUP BY 1) m ON l.CutoffDt = m.CutoffDt")

LATEST_RATE_DATE = (
    "SELECT Currency, max(RateDate) AS RateDate FROM currency_rates GROUP BY Currency")

LATEST_RATE = (
    f"WITH {PRICED} SELECT Currency, RateDate, CAST(Rate AS DOUBLE) AS Rate FROM current_rates")

JOIN_EFFECTIVE_RATE = (
    f"WITH {PRICED} SELECT AccountDb, AccountCR, DateOp, CAST(Amount AS DOUBLE) AS Amount, "
    "Currency, Comment, CAST(Rate AS DOUBLE) AS Rate, CAST(value AS DOUBLE) AS value FROM priced")

CONVERT_AMOUNT = (
    f"WITH {PRICED} SELECT Currency, DateOp, count(*) AS postings, CAST(sum(value) AS DOUBLE) "
    "AS value_sum FROM priced GROUP BY Currency, DateOp")

ASOF_RATE_CONVERSION = (
    f"WITH {PRICED}, eff AS (SELECT o.*, (SELECT max(r.RateDate) FROM currency_rates r WHERE "
    "r.Currency = o.Currency AND r.RateDate <= o.DateOp) AS EffDate FROM ops o) "
    "SELECT e.AccountDb, e.AccountCR, e.DateOp, e.Currency, CAST(e.Amount AS DOUBLE) AS Amount, "
    "r.RateDate, CAST(r.Rate AS DOUBLE) AS Rate, CAST(CAST(e.Amount AS DECIMAL(26,2)) * r.Rate "
    "AS DOUBLE) AS value FROM eff e JOIN rates r ON r.Currency = e.Currency AND "
    "r.RateDate = e.EffDate")

DROPPED_POSTINGS_REPORT = (
    f"WITH {PRICED} SELECT reason, Currency, DateOp, count(*) AS postings FROM (SELECT "
    "o.Currency, o.DateOp, CASE WHEN o.DateOp IS NULL THEN 'null_date' WHEN o.Currency IS NULL "
    "THEN 'null_currency' WHEN n.RateDate IS NULL THEN 'unrated_currency' WHEN o.DateOp < "
    "n.RateDate THEN 'before_latest_rate' END AS reason FROM ops o LEFT JOIN (SELECT DISTINCT "
    "Currency, RateDate FROM current_rates) n ON o.Currency = n.Currency) WHERE reason IS NOT "
    "NULL GROUP BY 1, 2, 3")

SUM_BY_CURRENCY = (
    f"WITH {PRICED}, legs AS (SELECT 'debit' AS side, AccountDb AS AccountId, DateOp, Currency, "
    "Rate, value FROM priced UNION ALL SELECT 'credit', AccountCR, DateOp, Currency, Rate, value "
    "FROM priced) SELECT side, AccountId, DateOp AS CutoffDt, Currency, CAST(Rate AS DOUBLE) AS "
    "Rate, CAST(round(sum(value), 2) AS DOUBLE) AS subtotal FROM legs GROUP BY side, AccountId, "
    "DateOp, Currency, Rate")

SUM_ACROSS_CURRENCIES = (
    f"WITH {PRICED}, legs AS (SELECT 'debit' AS side, AccountDb AS AccountId, DateOp, Currency, "
    "Rate, value FROM priced UNION ALL SELECT 'credit', AccountCR, DateOp, Currency, Rate, value "
    "FROM priced), subs AS (SELECT side, AccountId, DateOp, round(sum(value), 2) AS subtotal "
    "FROM legs GROUP BY side, AccountId, DateOp, Currency, Rate) SELECT side, AccountId, DateOp "
    "AS CutoffDt, CAST(round(sum(subtotal), 2) AS DOUBLE) AS total FROM subs GROUP BY 1, 2, 3")

PROJECT_MART_COLUMNS = (
    f"WITH {PRICED} SELECT AccountDb AS AccountId, 'debit' AS side, DateOp AS CutoffDt, "
    "CAST(value AS DOUBLE) AS value FROM priced WHERE AccountDb IS NOT NULL UNION ALL SELECT "
    "AccountCR, 'credit', DateOp, CAST(value AS DOUBLE) FROM priced WHERE AccountCR IS NOT NULL")

FILTER_COUNTER_ACCOUNT = "SELECT * FROM operations WHERE AccountCR = 40702"

FILTER_MASKS_NONE = (
    f"SELECT Comment, count(*) AS postings FROM operations WHERE Comment IS NOT NULL AND NOT "
    f"{VEHICLE_MATCH} GROUP BY Comment")

FILTER_MASKS_ANY = (
    f"SELECT Comment, count(*) AS postings FROM operations WHERE {FOOD_MATCH} GROUP BY Comment")

FILTER_CLIENT_TYPE = "SELECT * FROM bank_clients WHERE Type = 'Ф'"

JOIN_COUNTERPARTY_CLIENT = (
    f"WITH {PRICED} SELECT p.AccountDb, p.AccountCR, p.DateOp, CAST(p.value AS DOUBLE) AS value, "
    "o.ClientId, t.Type FROM priced p JOIN (SELECT DISTINCT AccountId, ClientId FROM accounts "
    "WHERE ClientId IS NOT NULL) o ON p.AccountCR = o.AccountId JOIN (SELECT DISTINCT ClientId, "
    "Type FROM bank_clients) t ON o.ClientId = t.ClientId")

ACCOUNT_PAIR_FLOWS = (
    f"WITH {PRICED} SELECT AccountDb, AccountCR, count(*) AS postings, CAST(round(sum(value), 2) "
    "AS DOUBLE) AS amount, min(DateOp) AS first_day, max(DateOp) AS last_day FROM priced WHERE "
    "AccountDb IS NOT NULL AND AccountCR IS NOT NULL GROUP BY 1, 2")

APPROX_DISTINCT_COUNTERPARTIES = (
    "SELECT AccountDb, CAST(count(DISTINCT AccountCR) AS DOUBLE) AS counterparties FROM "
    "operations WHERE AccountDb IS NOT NULL GROUP BY AccountDb")

TAX_CLEAR_BY_ACCOUNT_PREFIX = (
    f"WITH {PRICED}, tx AS (SELECT DISTINCT AccountId FROM accounts WHERE "
    "regexp_replace(AccountNum, '\\s', '', 'g') LIKE '40702%'), cl AS (SELECT DISTINCT AccountId "
    "FROM accounts WHERE regexp_replace(AccountNum, '\\s', '', 'g') LIKE '40802%'), "
    "t AS (SELECT AccountId, CutoffDt, round(sum(s), 2) AS TaxAmt FROM (SELECT AccountDb AS "
    "AccountId, DateOp AS CutoffDt, round(sum(value), 2) AS s FROM priced WHERE AccountDb IS "
    "NOT NULL AND AccountCR IN (SELECT AccountId FROM tx) GROUP BY AccountDb, DateOp, Currency, "
    "Rate) GROUP BY 1, 2), c AS (SELECT AccountId, CutoffDt, round(sum(s), 2) AS ClearAmt FROM "
    "(SELECT AccountCR AS AccountId, DateOp AS CutoffDt, round(sum(value), 2) AS s FROM priced "
    "WHERE AccountCR IS NOT NULL AND AccountDb IN (SELECT AccountId FROM cl) GROUP BY AccountCR, "
    "DateOp, Currency, Rate) GROUP BY 1, 2) SELECT COALESCE(t.AccountId, c.AccountId) AS "
    "AccountId, COALESCE(t.CutoffDt, c.CutoffDt) AS CutoffDt, CAST(t.TaxAmt AS DOUBLE) AS "
    "TaxAmt, CAST(c.ClearAmt AS DOUBLE) AS ClearAmt FROM t FULL JOIN c ON t.AccountId = "
    "c.AccountId AND t.CutoffDt = c.CutoffDt")

_AMOUNT = _parse("Amount", 2)

DQ_DUPLICATE_CLIENTS = (
    "SELECT count(*) AS violations FROM (SELECT ClientId FROM bank_clients GROUP BY ClientId "
    "HAVING count(*) > 1)")
DQ_DUPLICATE_ACCOUNTS = (
    "SELECT count(*) AS violations FROM (SELECT AccountId FROM accounts GROUP BY AccountId "
    "HAVING count(*) > 1)")
DQ_INCOMPLETE_OPERATIONS = (
    "SELECT count(*) AS violations FROM operations WHERE AccountDb IS NULL OR AccountCR IS NULL "
    f"OR DateOp IS NULL OR ({_AMOUNT}) IS NULL OR Currency IS NULL OR Comment IS NULL")
DQ_ZERO_AMOUNTS = f"SELECT count(*) AS violations FROM operations WHERE ({_AMOUNT}) = 0"
DQ_INCOMPLETE_CLIENTS = (
    "SELECT count(*) AS violations FROM bank_clients WHERE ClientId IS NULL OR ClientName IS "
    "NULL OR Type IS NULL OR Form IS NULL OR RegisterDate IS NULL")
DQ_INCOMPLETE_ACCOUNTS = (
    "SELECT count(*) AS violations FROM accounts WHERE AccountId IS NULL OR AccountNum IS NULL "
    "OR ClientId IS NULL OR DateOpen IS NULL")
DQ_REPORT = (
    f"SELECT 'duplicate_clients' AS check_name, ({DQ_DUPLICATE_CLIENTS}) AS violations UNION ALL "
    f"SELECT 'duplicate_accounts', ({DQ_DUPLICATE_ACCOUNTS}) UNION ALL "
    f"SELECT 'incomplete_operations', ({DQ_INCOMPLETE_OPERATIONS}) UNION ALL "
    f"SELECT 'zero_amounts', ({DQ_ZERO_AMOUNTS}) UNION ALL "
    f"SELECT 'incomplete_clients', ({DQ_INCOMPLETE_CLIENTS})")
DQ_UNKNOWN_ACCOUNTS = (
    "WITH k AS (SELECT DISTINCT AccountId FROM accounts WHERE AccountId IS NOT NULL) "
    "SELECT 'debit' AS side, 'null_account' AS problem, (SELECT count(*) FROM operations WHERE "
    "AccountDb IS NULL) AS postings UNION ALL SELECT 'debit', 'unknown_account', (SELECT "
    "count(*) FROM operations WHERE AccountDb IS NOT NULL AND AccountDb NOT IN (SELECT AccountId "
    "FROM k)) UNION ALL SELECT 'credit', 'null_account', (SELECT count(*) FROM operations WHERE "
    "AccountCR IS NULL) UNION ALL SELECT 'credit', 'unknown_account', (SELECT count(*) FROM "
    "operations WHERE AccountCR IS NOT NULL AND AccountCR NOT IN (SELECT AccountId FROM k))")
DQ_ORPHAN_ACCOUNTS = (
    "SELECT 'null_owner' AS problem, (SELECT count(*) FROM accounts WHERE ClientId IS NULL) AS "
    "rows UNION ALL SELECT 'unknown_owner', (SELECT count(*) FROM accounts WHERE ClientId IS NOT "
    "NULL AND ClientId NOT IN (SELECT ClientId FROM bank_clients WHERE ClientId IS NOT NULL))")
DQ_RATE_TABLE = (
    "WITH g AS (SELECT Currency, RateDate, count(*) AS n FROM currency_rates GROUP BY 1, 2), "
    "nw AS (SELECT Currency, max(RateDate) AS d FROM currency_rates WHERE Currency IS NOT NULL "
    "GROUP BY 1) "
    "SELECT 'null_currency' AS check_name, (SELECT count(*) FROM currency_rates WHERE Currency "
    "IS NULL) AS violations UNION ALL SELECT 'null_rate_date', (SELECT count(*) FROM "
    "currency_rates WHERE RateDate IS NULL) UNION ALL SELECT 'bad_rate', (SELECT count(*) FROM "
    f"currency_rates WHERE ({_parse('Rate', 6)}) IS NULL) UNION ALL SELECT 'duplicate_keys', "
    "(SELECT count(*) FROM g WHERE Currency IS NOT NULL AND RateDate IS NOT NULL AND n > 1) "
    "UNION ALL SELECT 'tied_latest', (SELECT count(*) FROM g JOIN nw ON g.Currency = nw.Currency "
    "AND g.RateDate = nw.d WHERE n > 1)")
DQ_REPEATED_POSTINGS = (
    "SELECT count(*) AS repeated_groups, COALESCE(sum(n - 1), 0) AS surplus_rows FROM (SELECT "
    "count(*) AS n FROM operations GROUP BY AccountDb, AccountCR, DateOp, Amount, Currency, "
    "Comment HAVING count(*) > 1)")
QUARANTINE_BAD_POSTINGS = (
    "SELECT *, CASE WHEN AccountDb IS NULL THEN 'null_debit_account' WHEN AccountCR IS NULL THEN "
    "'null_credit_account' WHEN DateOp IS NULL THEN 'null_date' WHEN "
    f"({_AMOUNT}) IS NULL THEN 'bad_amount' WHEN Currency IS NULL THEN 'null_currency' END AS "
    "reason FROM operations WHERE AccountDb IS NULL OR AccountCR IS NULL OR DateOp IS NULL OR "
    f"({_AMOUNT}) IS NULL OR Currency IS NULL")
DROP_REDELIVERED_POSTINGS = (
    "SELECT * FROM (SELECT *, min(LoadedAt) OVER (PARTITION BY AccountDb, AccountCR, DateOp, "
    "Amount, Currency, Comment) AS first_loaded FROM operations) WHERE LoadedAt > first_loaded")

# Payments mart priced as of each posting's date instead of the newest rate.
CORPORATE_PAYMENTS_ASOF = MART_CORPORATE_PAYMENTS.replace(
    "priced AS (", "priced_newest AS (", 1).replace(
    "individual_accounts AS (",
    "eff AS (SELECT o.*, (SELECT max(r.RateDate) FROM currency_rates r WHERE r.Currency = "
    "o.Currency AND r.RateDate <= o.DateOp) AS EffDate FROM ops o), priced AS (SELECT "
    "e.AccountDb, e.AccountCR, e.DateOp, e.Amount, e.Currency, e.Comment, r.RateDate, r.Rate, "
    "CAST(e.Amount AS DECIMAL(26,2)) * r.Rate AS value FROM eff e JOIN rates r ON r.Currency = "
    "e.Currency AND r.RateDate = e.EffDate), individual_accounts AS (", 1)

PARSE_DECIMAL_COMMA = (
    f"SELECT Amount, CAST({_AMOUNT} AS DOUBLE) AS value FROM (SELECT DISTINCT Amount FROM "
    "operations)")

UNKNOWN_ACCOUNT_POSTINGS = (
    "WITH legs AS (SELECT 'debit' AS side, AccountDb AS AccountId, DateOp FROM operations "
    "UNION ALL SELECT 'credit', AccountCR, DateOp FROM operations) SELECT side, AccountId, "
    "count(*) AS postings, min(DateOp) AS first_day, max(DateOp) AS last_day FROM legs WHERE "
    "AccountId IS NOT NULL AND AccountId NOT IN (SELECT AccountId FROM accounts WHERE AccountId "
    "IS NOT NULL) GROUP BY side, AccountId")


# Input checks over the stream: the same counts as the batch checks.
STREAM_QUALITY_COUNTS = (
    f"SELECT 'incomplete_operations' AS check_name, ({DQ_INCOMPLETE_OPERATIONS}) AS violations "
    f"UNION ALL SELECT 'zero_amounts', ({DQ_ZERO_AMOUNTS})")

LATE_POSTINGS = (
    "SELECT DateOp, count(*) FILTER (WHERE epoch(LoadedAt) < epoch(DateOp) + 8 * 86400) AS "
    "on_time, count(*) FILTER (WHERE epoch(LoadedAt) >= epoch(DateOp) + 8 * 86400) AS late "
    "FROM operations WHERE DateOp IS NOT NULL GROUP BY DateOp")


PAYMENT_BURSTS = """
SELECT AccountDb, min(LoadedAt) AS started, max(LoadedAt) AS ended, count(*) AS postings,
       count(DISTINCT AccountCR) AS payees
FROM (SELECT *, sum(begins) OVER (PARTITION BY AccountDb ORDER BY LoadedAt) AS series
      FROM (SELECT AccountDb, AccountCR, LoadedAt,
                   CASE WHEN LoadedAt - lag(LoadedAt) OVER (PARTITION BY AccountDb ORDER BY LoadedAt)
                             < INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS begins
            FROM operations WHERE AccountDb IS NOT NULL))
GROUP BY AccountDb, series HAVING count(*) >= 5
"""


def _dimension(table: str, key: str, columns: str) -> str:
    return (f"SELECT {columns} FROM (SELECT DISTINCT {columns} FROM {table} WHERE {key} IS NOT "
            f"NULL) d WHERE {key} IN (SELECT {key} FROM (SELECT DISTINCT {columns} FROM {table} "
            f"WHERE {key} IS NOT NULL) GROUP BY {key} HAVING count(*) = 1)")


MERGE_ACCOUNT_DIMENSION = _dimension("accounts", "AccountId",
                                     "AccountId, AccountNum, ClientId, DateOpen")
MERGE_CLIENT_DIMENSION = _dimension("bank_clients", "ClientId",
                                    "ClientId, ClientName, Type, Form, RegisterDate")

MART_MANIFEST = (
    f"{_MARTS_WITH} SELECT 'corporate_payments' AS mart, CutoffDt, count(*) AS rows, "
    "CAST(sum(COALESCE(PaymentAmt, 0) + COALESCE(EnrollementAmt, 0)) AS DOUBLE) AS total "
    "FROM payments GROUP BY CutoffDt UNION ALL SELECT 'corporate_account', CutoffDt, count(*), "
    "CAST(sum(TotalAmt) AS DOUBLE) FROM account_mart GROUP BY CutoffDt UNION ALL SELECT "
    "'corporate_info', CutoffDt, count(*), CAST(sum(TotalAmt) AS DOUBLE) FROM info_mart "
    "GROUP BY CutoffDt")

PREVIEW_MART = (
    f"{_MARTS_WITH} SELECT CAST(row_number() OVER (ORDER BY AccountId NULLS FIRST, CutoffDt "
    "NULLS FIRST, ClientId NULLS FIRST, ClientName NULLS FIRST, AccountNum NULLS FIRST, "
    "DateOpen NULLS FIRST) AS INTEGER) AS row_no, AccountId, AccountNum, DateOpen, ClientId, "
    "ClientName, CAST(TotalAmt AS DOUBLE) AS TotalAmt, CutoffDt FROM account_mart "
    "ORDER BY row_no LIMIT 20")

# CSV round trips: the tables as read back, where empty text becomes NULL.
SCAN_CLIENTS_CSV = (
    "SELECT ClientId, NULLIF(ClientName, '') AS ClientName, NULLIF(Type, '') AS Type, "
    "NULLIF(Form, '') AS Form, RegisterDate FROM bank_clients")
SCAN_ACCOUNTS_CSV = (
    "SELECT AccountId, NULLIF(AccountNum, '') AS AccountNum, ClientId, DateOpen FROM accounts")
SCAN_OPERATIONS_CSV = (
    "SELECT AccountDb, AccountCR, DateOp, CAST(" + _parse("NULLIF(Amount, '')", 2)
    + " AS DOUBLE) AS Amount, NULLIF(Currency, '') AS Currency, NULLIF(Comment, '') AS Comment "
    "FROM operations")
SCAN_RATES_CSV = (
    "SELECT NULLIF(Currency, '') AS Currency, CAST(" + _parse("NULLIF(Rate, '')", 6)
    + " AS DOUBLE) AS Rate, RateDate FROM currency_rates")

SINK_PARTITIONED_PARQUET = (
    f"{_PAYMENTS_WITH} SELECT CutoffDt, count(*) AS rows FROM payments GROUP BY CutoffDt")

RELOAD_CHANGED_DAYS = (
    f"SELECT m.*, m.CutoffDt IN (SELECT DateOp FROM operations WHERE epoch(LoadedAt) >= "
    f"epoch(DATE '2020-03-01') AND DateOp IS NOT NULL) AS rewritten FROM "
    f"({MART_MANIFEST}) m")

# Directed 2- and 3-cycles among payer/payee accounts of priced postings.
PAYMENT_CYCLES_SHORT = (
    f"WITH {PRICED}, e AS (SELECT DISTINCT AccountDb AS s, AccountCR AS t FROM priced WHERE "
    "AccountDb IS NOT NULL AND AccountCR IS NOT NULL AND AccountDb <> AccountCR) "
    "SELECT a.s AS a1, a.t AS a2, CAST(NULL AS BIGINT) AS a3, 2 AS length FROM e a JOIN e b "
    "ON a.s = b.t AND a.t = b.s WHERE a.s < a.t UNION ALL SELECT a.s, a.t, b.t, 3 FROM e a "
    "JOIN e b ON a.t = b.s JOIN e c ON b.t = c.s AND c.t = a.s WHERE a.s < a.t AND a.s < b.t "
    "AND a.t <> b.t")

# Clients linked through payments: every client reachable from each client,
# keeping the smallest id (a reachability closure; meant for small tables).
CLIENT_PAYMENT_COMPONENTS = (
    f"WITH RECURSIVE {PRICED}, owners AS (SELECT DISTINCT AccountId, ClientId FROM accounts "
    "WHERE AccountId IS NOT NULL AND ClientId IS NOT NULL), links AS (SELECT DISTINCT "
    "d.ClientId AS a, c.ClientId AS b FROM (SELECT DISTINCT AccountDb, AccountCR FROM priced) p "
    "JOIN owners d ON p.AccountDb = d.AccountId JOIN owners c ON p.AccountCR = c.AccountId), "
    "both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links), "
    "reach(c, r) AS (SELECT a, a FROM both_ways UNION SELECT reach.c, w.b FROM reach JOIN "
    "both_ways w ON reach.r = w.a) SELECT c AS ClientId, min(r) AS component FROM reach "
    "GROUP BY c")

# Jobs of ledgermart.jobs and the SQL stating their results.
RATE_GAPS = """
WITH dated AS (SELECT DISTINCT Currency, RateDate FROM currency_rates
               WHERE Currency IS NOT NULL AND RateDate IS NOT NULL),
days AS (SELECT Currency, CAST(unnest(generate_series(CAST(min(RateDate) AS TIMESTAMP),
           (SELECT CAST(max(DateOp) AS TIMESTAMP) FROM operations), INTERVAL 1 DAY)) AS DATE) AS day
         FROM dated GROUP BY Currency),
missing AS (SELECT * FROM days ANTI JOIN dated ON days.Currency = dated.Currency AND day = RateDate
            WHERE isodow(day) <= 5),
used AS (SELECT m.Currency, m.day, max(d.RateDate) AS used_date FROM missing m
         JOIN dated d ON d.Currency = m.Currency AND d.RateDate < m.day GROUP BY ALL)
SELECT u.Currency, u.day, used_date, CAST(u.day - used_date AS INTEGER) AS days_old, count(o.DateOp) AS postings
FROM used u LEFT JOIN operations o ON o.Currency = u.Currency AND o.DateOp = u.day GROUP BY ALL
"""

ACCOUNT_DORMANCY = f"""
WITH booked AS (SELECT * FROM operations WHERE DateOp IS NOT NULL AND {_parse('Amount', 2)} <> 0),
active AS (SELECT AccountDb AS AccountId, DateOp AS day FROM booked
           UNION SELECT AccountCR, DateOp FROM booked),
spells AS (SELECT a.AccountId, a.day AS last_active, min(b.day) AS resumed
           FROM active a LEFT JOIN active b ON a.AccountId = b.AccountId AND b.day > a.day GROUP BY ALL),
sized AS (SELECT *, CAST(COALESCE(resumed - 1, (SELECT max(DateOp) FROM operations)) - last_active AS INTEGER)
            AS quiet_days FROM spells)
SELECT s.AccountId, o.ClientId, last_active, resumed, quiet_days
FROM sized s JOIN (SELECT DISTINCT AccountId, ClientId FROM accounts) o ON s.AccountId = o.AccountId
WHERE quiet_days >= 30
"""

ACCOUNT_STATEMENTS = f"""
WITH account_dim AS ({MERGE_ACCOUNT_DIMENSION}), client_dim AS ({MERGE_CLIENT_DIMENSION}),
dated AS (SELECT * REPLACE ({_parse('Amount', 2)} AS Amount) FROM operations WHERE DateOp IS NOT NULL),
legs AS (SELECT AccountDb AS AccountId, DateOp, 'debit' AS side, AccountCR AS other_account, Amount, Currency,
           Comment, -COALESCE(Amount, 0) AS moved FROM dated
         UNION ALL SELECT AccountCR, DateOp, 'credit', AccountDb, Amount, Currency, Comment, COALESCE(Amount, 0)
         FROM dated)
SELECT l.AccountId, a.ClientId, l.DateOp, l.side, l.other_account, o.AccountNum AS other_num,
       c.ClientName AS other_name, CAST(l.Amount AS DOUBLE) AS Amount, l.Currency, l.Comment,
       CAST(sum(l.moved) OVER (PARTITION BY l.AccountId, l.Currency ORDER BY l.DateOp) AS DOUBLE) AS net
FROM legs l JOIN account_dim a ON l.AccountId = a.AccountId
LEFT JOIN account_dim o ON l.other_account = o.AccountId LEFT JOIN client_dim c ON o.ClientId = c.ClientId
"""

# Thousands groups with one kind of separator: a blank, a no-break blank or a dot.
_GROUPED = "|".join(f"-?[0-9]{{1,3}}({mark}[0-9]{{3}})+(,[0-9]+)?" for mark in (" ", "\u00a0", "[.]"))
REPAIR_POSTINGS = f"""
WITH plain AS (SELECT *, {_parse('Amount', 2)} AS parsed,
    CASE WHEN regexp_full_match(trim(Amount), '{_GROUPED}')
         THEN regexp_replace(trim(Amount), '[ \u00a0.]', '', 'g') END AS bare,
    CASE upper(trim(Currency)) WHEN 'EUR' THEN 'EU' ELSE upper(trim(Currency)) END AS new_currency FROM operations),
read AS (SELECT *, {_parse('bare', 2)} AS repaired FROM plain)
SELECT AccountDb, AccountCR, DateOp, Amount, Currency, Comment, LoadedAt,
       CAST(COALESCE(parsed, repaired) AS DOUBLE) AS new_amount, new_currency
FROM read WHERE (parsed IS NULL AND repaired IS NOT NULL) OR new_currency <> Currency
"""

_BLANKS = r"[\s\x0B\x85\p{Z}]"
MONTHLY_TRIAL_BALANCE = f"""
WITH account_dim AS ({MERGE_ACCOUNT_DIMENSION}),
numbers AS (SELECT AccountId, NULLIF(left(regexp_replace(AccountNum, '{_BLANKS}', '', 'g'), 5), '') AS balance_account
            FROM account_dim),
counted AS (SELECT *, {_parse('Amount', 2)} AS parsed, CAST(date_trunc('month', DateOp) AS DATE) AS month
            FROM operations WHERE DateOp IS NOT NULL),
sides AS (SELECT month, Currency, AccountDb AS AccountId, parsed AS debit, 0 AS credit FROM counted WHERE parsed IS NOT NULL
          UNION ALL SELECT month, Currency, AccountCR, 0, parsed FROM counted WHERE parsed IS NOT NULL),
months AS (SELECT month, Currency, balance_account, sum(debit) AS debit, sum(credit) AS credit
           FROM sides LEFT JOIN numbers USING (AccountId) GROUP BY ALL)
SELECT m.month, m.Currency, m.balance_account, CAST(COALESCE(sum(e.credit - e.debit), 0) AS DOUBLE) AS opening,
       CAST(m.debit AS DOUBLE) AS debit, CAST(m.credit AS DOUBLE) AS credit,
       CAST(COALESCE(sum(e.credit - e.debit), 0) + m.credit - m.debit AS DOUBLE) AS closing
FROM months m LEFT JOIN months e ON e.month < m.month AND e.Currency IS NOT DISTINCT FROM m.Currency
     AND e.balance_account IS NOT DISTINCT FROM m.balance_account
GROUP BY m.month, m.Currency, m.balance_account, m.debit, m.credit
"""

REVALUE_CURRENCY_POSITIONS = f"""
WITH daily AS (SELECT Currency, RateDate, max(rate) AS rate FROM (SELECT *, {_parse('Rate', 6)} AS rate FROM
               (SELECT Currency, RateDate, Rate FROM currency_rates)) t(Currency, RateDate, text, rate)
               WHERE rate IS NOT NULL AND RateDate IS NOT NULL GROUP BY ALL),
due AS (SELECT *, {_parse('Amount', 2)} AS parsed FROM operations WHERE DateOp <= DATE '2020-03-31' AND Currency <> 'RUB'),
priced AS (SELECT d.AccountDb, d.AccountCR, d.Currency, d.parsed, d.parsed * r.rate AS value
           FROM due d ASOF JOIN daily r ON d.Currency = r.Currency AND d.DateOp >= r.RateDate WHERE d.parsed IS NOT NULL),
moves AS (SELECT AccountCR AS AccountId, Currency, parsed, value FROM priced
          UNION ALL SELECT AccountDb, Currency, -parsed, -value FROM priced),
positions AS (SELECT AccountId, Currency, sum(parsed) AS position, sum(value) AS booked FROM moves
              WHERE AccountId IS NOT NULL GROUP BY ALL),
closing AS (SELECT Currency, arg_max(rate, RateDate) AS rate FROM daily WHERE RateDate <= DATE '2020-03-31' GROUP BY Currency)
SELECT AccountId, Currency, CAST(position AS DOUBLE) AS position, CAST(booked AS DOUBLE) AS booked,
       CAST(CAST(position AS DECIMAL(20,2)) * rate AS DOUBLE) AS revalued,
       CAST(CAST(position AS DECIMAL(20,2)) * rate - booked AS DOUBLE) AS gain
FROM positions JOIN closing USING (Currency)
"""

_INVOICE = (r"(?i)(?:^|[^\p{L}\p{M}])[сc]ч(?:[еe]\x{308}?|[ёë])[тt][уy]_№_([0-9]+)_[оo][тt]_"
            r"([0-9]{2}\.[0-9]{2}\.[0-9]{4})").replace("_", f"{_BLANKS}*")
PAYMENTS_BY_INVOICE = f"""
WITH kept AS (SELECT *, {_parse('Amount', 2)} AS parsed FROM operations WHERE AccountDb IS NOT NULL AND AccountCR IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY AccountDb, AccountCR, DateOp, Amount, Currency, Comment ORDER BY LoadedAt) = 1),
places AS (SELECT *, regexp_extract_all(Comment, '{_INVOICE}', 1) AS numbers,
                  regexp_extract_all(Comment, '{_INVOICE}', 2) AS days FROM kept),
valid AS (SELECT *, list_position([try_strptime(d, '%d.%m.%Y') IS NOT NULL for d in days], true) AS first FROM places)
SELECT AccountDb, AccountCR, numbers[first] AS invoice, CAST(strptime(days[first], '%d.%m.%Y') AS DATE) AS invoice_date, Currency,
       count(*) AS payments, min(DateOp) AS first_paid, max(DateOp) AS last_paid, CAST(sum(parsed) AS DOUBLE) AS paid
FROM valid WHERE first > 0 GROUP BY ALL
"""

BY_QUERY = {
    "monthly_trial_balance": MONTHLY_TRIAL_BALANCE,
    "revalue_currency_positions": REVALUE_CURRENCY_POSITIONS,
    "payments_by_invoice": PAYMENTS_BY_INVOICE,
    "account_statements": ACCOUNT_STATEMENTS,
    "account_dormancy": ACCOUNT_DORMANCY,
    "rate_gaps": RATE_GAPS,
    "repair_postings": REPAIR_POSTINGS,
    "unknown_account_postings": UNKNOWN_ACCOUNT_POSTINGS,
    "parse_decimal_comma": PARSE_DECIMAL_COMMA,
    "latest_rate_date": LATEST_RATE_DATE,
    "latest_rate": LATEST_RATE,
    "join_effective_rate": JOIN_EFFECTIVE_RATE,
    "convert_amount": CONVERT_AMOUNT,
    "asof_rate_conversion": ASOF_RATE_CONVERSION,
    "dropped_postings_report": DROPPED_POSTINGS_REPORT,
    "payment_amt": PAYMENT_AMT,
    "enrollement_amt": ENROLLEMENT_AMT,
    "tax_amt": TAX_AMT,
    "clear_amt": CLEAR_AMT,
    "cars_amt": CARS_AMT,
    "food_amt": FOOD_AMT,
    "fl_amt": FL_AMT,
    "sum_by_currency": SUM_BY_CURRENCY,
    "sum_across_currencies": SUM_ACROSS_CURRENCIES,
    "project_mart_columns": PROJECT_MART_COLUMNS,
    "merge_debit_measures": MERGE_DEBIT_MEASURES,
    "merge_credit_measures": MERGE_CREDIT_MEASURES,
    "attach_account_owner": ATTACH_ACCOUNT_OWNER,
    "merge_debit_credit": MERGE_DEBIT_CREDIT,
    "mart_corporate_payments": MART_CORPORATE_PAYMENTS,
    "mart_corporate_account": MART_CORPORATE_ACCOUNT,
    "mart_corporate_info": MART_CORPORATE_INFO,
    "corporate_payments_asof": CORPORATE_PAYMENTS_ASOF,
    "null_safe_total": NULL_SAFE_TOTAL,
    "enrich_account_client": ENRICH_ACCOUNT_CLIENT,
    "client_day_rollup": CLIENT_DAY_ROLLUP,
    "enrich_client_attributes": ENRICH_CLIENT_ATTRIBUTES,
    "sort_mart": SORT_MART,
    "top_clients_by_day": TOP_CLIENTS_BY_DAY,
    "monthly_account_turnover": MONTHLY_ACCOUNT_TURNOVER,
    "reconcile_account_and_client_totals": RECONCILE_ACCOUNT_AND_CLIENT_TOTALS,
    "reconcile_ledger_to_marts": RECONCILE_LEDGER_TO_MARTS,
    "filter_counter_account": FILTER_COUNTER_ACCOUNT,
    "filter_masks_none": FILTER_MASKS_NONE,
    "filter_masks_any": FILTER_MASKS_ANY,
    "filter_client_type": FILTER_CLIENT_TYPE,
    "join_counterparty_client": JOIN_COUNTERPARTY_CLIENT,
    "account_pair_flows": ACCOUNT_PAIR_FLOWS,
    "approx_distinct_counterparties": APPROX_DISTINCT_COUNTERPARTIES,
    "tax_clear_by_account_prefix": TAX_CLEAR_BY_ACCOUNT_PREFIX,
    "dq_duplicate_clients": DQ_DUPLICATE_CLIENTS,
    "dq_duplicate_accounts": DQ_DUPLICATE_ACCOUNTS,
    "dq_incomplete_operations": DQ_INCOMPLETE_OPERATIONS,
    "dq_zero_amounts": DQ_ZERO_AMOUNTS,
    "dq_incomplete_clients": DQ_INCOMPLETE_CLIENTS,
    "dq_incomplete_accounts": DQ_INCOMPLETE_ACCOUNTS,
    "dq_report": DQ_REPORT,
    "dq_unknown_accounts": DQ_UNKNOWN_ACCOUNTS,
    "dq_orphan_accounts": DQ_ORPHAN_ACCOUNTS,
    "dq_rate_table": DQ_RATE_TABLE,
    "dq_repeated_postings": DQ_REPEATED_POSTINGS,
    "quarantine_bad_postings": QUARANTINE_BAD_POSTINGS,
    "payment_cycles_short": PAYMENT_CYCLES_SHORT,
    "client_payment_components": CLIENT_PAYMENT_COMPONENTS,
}
