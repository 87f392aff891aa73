"""Plain-SQL statements of what the reports return, for checking them.

Each constant is a single SELECT over tables named sessions, leads,
lead_updates, ya_ads and vk_ads, written for DuckDB. Tests run it on the same
Parquet files and compare with the Spark job. Ratios are computed with exact
integer arithmetic, so both engines must agree to the cent.
"""

from __future__ import annotations


def _ratio(n: str, d: str) -> str:
    """SQL for round(n / d, 2) half away from zero, NULL for a zero or NULL divisor."""
    num = f"CAST(({n}) AS HUGEINT)"
    den = f"CAST(({d}) AS HUGEINT)"
    return (
        f"(CASE WHEN {den} IS NULL OR {den} = 0 OR {num} IS NULL THEN NULL ELSE "
        f"CAST(CAST(sign({num}) * sign({den}) * ((200 * abs({num}) + abs({den})) // (2 * abs({den}))) "
        f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END)"
    )


def _pct(n: str, d: str) -> str:
    return _ratio(f"100 * CAST(({n}) AS HUGEINT)", d)


def _pearson(x: str, y: str) -> str:
    return (
        f"(CASE WHEN regr_count({y}, {x}) < 2 OR regr_sxx({y}, {x}) * regr_syy({y}, {x}) = 0 THEN NULL "
        f"ELSE regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END)"
    )


# Winning sessions of each visitor and their credited leads.
_WINNERS = """
winning_time AS (
    SELECT visitor_id, max(visit_date) AS won_at
    FROM sessions
    WHERE medium <> 'organic' AND visitor_id IS NOT NULL
    GROUP BY visitor_id
),
credited AS (
    SELECT s.visitor_id, s.visit_date AS visit_ts, s.source AS utm_source, s.medium AS utm_medium,
           s.campaign AS utm_campaign, l.lead_id, l.created_at, l.amount, l.closing_reason, l.status_id
    FROM sessions s
    JOIN winning_time w ON w.visitor_id = s.visitor_id AND w.won_at = s.visit_date
    LEFT JOIN leads l ON l.visitor_id = s.visitor_id AND l.created_at >= s.visit_date
),
attributed AS (
    SELECT visitor_id, CAST(visit_ts AS DATE) AS visit_date, utm_source, utm_medium, utm_campaign,
           lead_id, created_at, amount, status_id
    FROM credited
)"""


def _feed_sum(keys: str) -> str:
    return f"""
    SELECT CAST(campaign_date AS DATE) AS campaign_date, {keys}, CAST(sum(daily_spent) AS BIGINT) AS spent
    FROM ya_ads GROUP BY CAST(campaign_date AS DATE), {keys}
    UNION ALL
    SELECT CAST(campaign_date AS DATE) AS campaign_date, {keys}, CAST(sum(daily_spent) AS BIGINT) AS spent
    FROM vk_ads GROUP BY CAST(campaign_date AS DATE), {keys}"""


_CAMPAIGN_SPEND = "campaign_spend AS (" + _feed_sum("utm_source, utm_medium, utm_campaign") + "\n)"
_CONTENT_SPEND = "content_spend AS (" + _feed_sum("utm_source, utm_medium, utm_campaign, utm_content") + "\n)"


def _performance(spend_table: str, revenue: str = "a.amount") -> str:
    return f"""
    SELECT a.visit_date, a.utm_source, a.utm_medium, a.utm_campaign, sp.spent AS cost,
           count(DISTINCT a.visitor_id) AS visitors_count,
           count(DISTINCT a.lead_id) AS leads_count,
           count(DISTINCT CASE WHEN a.status_id = 142 THEN a.lead_id END) AS purchases_count,
           CAST(sum({revenue}) AS BIGINT) AS revenue
    FROM attributed a
    LEFT JOIN {spend_table} sp
      ON sp.campaign_date = a.visit_date AND sp.utm_source = a.utm_source
     AND sp.utm_medium = a.utm_medium AND sp.utm_campaign = a.utm_campaign
    GROUP BY a.visit_date, a.utm_source, a.utm_medium, a.utm_campaign, sp.spent"""


_PERF_ORDER = """
ORDER BY revenue DESC NULLS LAST, visit_date ASC NULLS LAST, visitors_count DESC NULLS LAST,
         utm_source ASC NULLS LAST, utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST"""

_DASHBOARD = f"WITH {_WINNERS},\n{_CONTENT_SPEND},\ndash AS ({_performance('content_spend')}\n)\n"


def _unit_cost_select(keys: str, metrics: list[str]) -> str:
    exprs = {
        "cpu": _ratio("sum(cost)", "sum(visitors_count)"),
        "cpl": _ratio("sum(cost)", "sum(leads_count)"),
        "cppu": _ratio("sum(cost)", "sum(purchases_count)"),
        "roi": _pct("sum(revenue) - sum(cost)", "sum(cost)"),
    }
    cols = ", ".join(f"{exprs[m]} AS {m}" for m in metrics)
    head = f"{keys}, " if keys else ""
    group = f" GROUP BY {keys}" if keys else ""
    return f"SELECT {head}{cols} FROM dash{group}"


LAST_PAID_VISIT_SQL = """
SELECT visitor_id, max(visit_date) AS last_visit
FROM sessions WHERE medium <> 'organic'
GROUP BY visitor_id
"""

LAST_PAID_ATTRIBUTION_SQL = f"WITH {_WINNERS}\nSELECT * FROM attributed"

LAST_PAID_CLICK_REPORT_SQL = f"""WITH {_WINNERS}
SELECT visitor_id, utm_source, utm_medium, utm_campaign, lead_id, closing_reason, status_id,
       coalesce(amount, 0) AS amount,
       strftime(visit_ts, '%Y-%m-%d %H:%M:%S.%g') AS visit_date,
       strftime(created_at, '%Y-%m-%d %H:%M:%S.%g') AS created_at
FROM credited
ORDER BY amount DESC NULLS LAST, visit_date, utm_source, utm_medium, utm_campaign
"""

TOP_ATTRIBUTED_DEALS_SQL = f"""WITH {_WINNERS},
report AS (
    SELECT visitor_id, strftime(visit_ts, '%Y-%m-%d %H:%M:%S.%g') AS visit_date, utm_source, utm_medium,
           utm_campaign, lead_id, strftime(created_at, '%Y-%m-%d %H:%M:%S.%g') AS created_at,
           coalesce(amount, 0) AS amount, closing_reason, status_id
    FROM credited
)
SELECT * FROM report
ORDER BY amount DESC NULLS LAST, visit_date ASC NULLS LAST, utm_source ASC NULLS LAST,
         utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST, visitor_id ASC NULLS LAST,
         lead_id ASC NULLS LAST, created_at ASC NULLS LAST, closing_reason ASC NULLS LAST,
         status_id ASC NULLS LAST
LIMIT 10
"""

CAMPAIGN_DAY_SPEND_SQL = _feed_sum("utm_source, utm_medium, utm_campaign")

CONTENT_DAY_SPEND_SQL = _feed_sum("utm_source, utm_medium, utm_campaign, utm_content")

SPEND_BY_CAMPAIGN_SQL = f"""WITH {_CONTENT_SPEND}
SELECT utm_campaign, CAST(sum(spent) AS BIGINT) AS utm_campaign_cost FROM content_spend
GROUP BY utm_campaign ORDER BY utm_campaign_cost DESC NULLS FIRST
"""

SPEND_BY_CONTENT_SQL = f"""WITH {_CONTENT_SPEND}
SELECT utm_content, CAST(sum(spent) AS BIGINT) AS utm_content_cost FROM content_spend GROUP BY utm_content
"""

SPEND_BY_MEDIUM_SQL = f"""WITH {_CONTENT_SPEND}
SELECT utm_medium, CAST(sum(spent) AS BIGINT) AS utm_medium_cost FROM content_spend
GROUP BY utm_medium ORDER BY utm_medium_cost DESC NULLS FIRST
"""

_DAILY_SPEND = """daily_spend AS (
    SELECT campaign_date, CAST(sum(daily_spent) AS BIGINT) AS spent FROM (
        SELECT CAST(campaign_date AS DATE) AS campaign_date, daily_spent FROM ya_ads
        UNION ALL
        SELECT CAST(campaign_date AS DATE) AS campaign_date, daily_spent FROM vk_ads
    ) GROUP BY campaign_date
)"""

DAILY_SPEND_SQL = f"WITH {_DAILY_SPEND}\nSELECT * FROM daily_spend ORDER BY campaign_date ASC NULLS LAST"

FEED_OVERLAP_KEYS_SQL = """
WITH ya AS (
    SELECT CAST(campaign_date AS DATE) AS campaign_date, utm_source, utm_medium, utm_campaign,
           CAST(sum(daily_spent) AS BIGINT) AS ya_spent
    FROM ya_ads
    WHERE campaign_date IS NOT NULL AND utm_source IS NOT NULL AND utm_medium IS NOT NULL AND utm_campaign IS NOT NULL
    GROUP BY ALL
), vk AS (
    SELECT CAST(campaign_date AS DATE) AS campaign_date, utm_source, utm_medium, utm_campaign,
           CAST(sum(daily_spent) AS BIGINT) AS vk_spent
    FROM vk_ads
    WHERE campaign_date IS NOT NULL AND utm_source IS NOT NULL AND utm_medium IS NOT NULL AND utm_campaign IS NOT NULL
    GROUP BY ALL
)
SELECT ya.campaign_date, ya.utm_source, ya.utm_medium, ya.utm_campaign, ya_spent, vk_spent
FROM ya JOIN vk USING (campaign_date, utm_source, utm_medium, utm_campaign)
"""

CAMPAIGN_PERFORMANCE_SQL = f"""WITH {_WINNERS},
{_CAMPAIGN_SPEND},
perf AS ({_performance('campaign_spend')}
)
SELECT visit_date, utm_source, utm_medium, utm_campaign, visitors_count,
       coalesce(CAST(cost AS VARCHAR), '') AS total_cost, leads_count, purchases_count, revenue
FROM perf {_PERF_ORDER}
"""

WON_REVENUE_PERFORMANCE_SQL = f"""WITH {_WINNERS},
{_CAMPAIGN_SPEND},
perf AS ({_performance('campaign_spend', "CASE WHEN a.status_id = 142 THEN a.amount END")}
)
SELECT visit_date, utm_source, utm_medium, utm_campaign, visitors_count,
       coalesce(CAST(cost AS VARCHAR), '') AS total_cost, leads_count, purchases_count, revenue
FROM perf {_PERF_ORDER}
"""

TOP_CAMPAIGNS_SQL = f"""WITH {_WINNERS},
{_CAMPAIGN_SPEND},
perf AS ({_performance('campaign_spend')}
)
SELECT visit_date, visitors_count, utm_source, utm_medium, utm_campaign,
       coalesce(CAST(cost AS VARCHAR), '') AS total_cost, leads_count, purchases_count, revenue
FROM perf {_PERF_ORDER}, total_cost ASC NULLS LAST
LIMIT 15
"""

DASHBOARD_PERFORMANCE_SQL = f"""{_DASHBOARD}
SELECT visit_date, utm_source, utm_medium, utm_campaign, cost AS total_cost, visitors_count, leads_count,
       purchases_count, revenue
FROM dash {_PERF_ORDER}
"""

COST_PER_VISITOR_SQL = _DASHBOARD + _unit_cost_select("", ["cpu"])
COST_PER_LEAD_SQL = _DASHBOARD + _unit_cost_select("", ["cpl"])
COST_PER_PURCHASE_SQL = _DASHBOARD + _unit_cost_select("", ["cppu"])
DAILY_COST_PER_VISITOR_SQL = _DASHBOARD + _unit_cost_select("visit_date", ["cpu"]) + " ORDER BY visit_date"
DAILY_COST_PER_LEAD_SQL = _DASHBOARD + _unit_cost_select("visit_date", ["cpl"]) + " ORDER BY visit_date"
DAILY_COST_PER_PURCHASE_SQL = _DASHBOARD + _unit_cost_select("visit_date", ["cppu"]) + " ORDER BY visit_date"
DAILY_ROI_SQL = _DASHBOARD + _unit_cost_select("visit_date", ["roi"]) + " ORDER BY visit_date"
CAMPAIGN_UNIT_ECONOMICS_SQL = (
    _DASHBOARD
    + _unit_cost_select("utm_source, utm_medium, utm_campaign", ["cpu", "cpl", "cppu", "roi"])
    + " ORDER BY cpu NULLS LAST, cpl NULLS LAST, cppu NULLS LAST, roi NULLS LAST"
)
ROI_BY_MEDIUM_SQL = (
    _DASHBOARD
    + "SELECT utm_medium, CAST(sum(revenue) AS BIGINT) AS total_revenue, CAST(sum(cost) AS BIGINT) AS total_cost, "
    + _pct("sum(revenue) - sum(cost)", "sum(cost)")
    + " AS roi FROM dash GROUP BY utm_medium ORDER BY roi DESC NULLS FIRST"
)

REPORT_UNIT_COSTS_SQL = f"""WITH {_WINNERS},
{_CAMPAIGN_SPEND},
dash AS ({_performance('campaign_spend')}
)
SELECT {_ratio("sum(cost)", "sum(visitors_count)")} AS cpu,
       {_ratio("sum(cost)", "sum(leads_count)")} AS cpl,
       {_ratio("sum(cost)", "sum(purchases_count)")} AS cppu,
       {_pct("sum(revenue) - sum(cost)", "sum(cost)")} AS roi
FROM dash
"""

WEEKLY_CAMPAIGN_PERFORMANCE_SQL = f"""WITH {_WINNERS},
weekly_spend AS (
    SELECT CAST(date_trunc('week', campaign_date) AS DATE) AS week_start, utm_source, utm_medium, utm_campaign,
           CAST(sum(daily_spent) AS BIGINT) AS total_cost
    FROM (SELECT * FROM ya_ads UNION ALL SELECT * FROM vk_ads)
    GROUP BY ALL
),
weekly AS (
    SELECT CAST(date_trunc('week', visit_date) AS DATE) AS week_start, utm_source, utm_medium, utm_campaign,
           count(DISTINCT visitor_id) AS visitors_count, count(DISTINCT lead_id) AS leads_count,
           count(DISTINCT CASE WHEN status_id = 142 THEN lead_id END) AS purchases_count,
           CAST(sum(amount) AS BIGINT) AS revenue
    FROM attributed GROUP BY ALL
)
SELECT w.*, s.total_cost
FROM weekly w LEFT JOIN weekly_spend s
  ON s.week_start = w.week_start AND s.utm_source = w.utm_source AND s.utm_medium = w.utm_medium
 AND s.utm_campaign = w.utm_campaign
"""

UNATTRIBUTED_SPEND_SQL = f"""WITH {_WINNERS},
{_CAMPAIGN_SPEND}
SELECT * FROM campaign_spend c
WHERE NOT EXISTS (
    SELECT 1 FROM attributed a
    WHERE a.visit_date = c.campaign_date AND a.utm_source = c.utm_source
      AND a.utm_medium = c.utm_medium AND a.utm_campaign = c.utm_campaign
)
"""

SPEND_RECONCILIATION_SQL = f"""WITH {_WINNERS},
{_CAMPAIGN_SPEND},
{_DAILY_SPEND},
perf AS ({_performance('campaign_spend')}
),
reported AS (SELECT visit_date AS day, CAST(sum(cost) AS BIGINT) AS reported_cost FROM perf GROUP BY visit_date)
SELECT d.campaign_date AS day, d.spent AS raw_spend, r.reported_cost, d.spent - r.reported_cost AS gap
FROM daily_spend d LEFT JOIN reported r ON r.day = d.campaign_date
WHERE d.campaign_date IS NOT NULL
"""

DAILY_MARKETING_SUMMARY_SQL = """
WITH v AS (
    SELECT CAST(visit_date AS DATE) AS day, count(visitor_id) AS visits, count(DISTINCT visitor_id) AS unique_visitors,
           count(*) FILTER (WHERE medium <> 'organic') AS paid_visits
    FROM sessions GROUP BY 1
), l AS (
    SELECT CAST(created_at AS DATE) AS day, count(lead_id) AS leads,
           count(lead_id) FILTER (WHERE status_id = 142) AS purchases
    FROM leads GROUP BY 1
), s AS (
    SELECT CAST(campaign_date AS DATE) AS day, CAST(sum(daily_spent) AS BIGINT) AS spend
    FROM (SELECT campaign_date, daily_spent FROM ya_ads UNION ALL SELECT campaign_date, daily_spent FROM vk_ads)
    GROUP BY 1
), days AS (
    SELECT day FROM v UNION SELECT day FROM l UNION SELECT day FROM s
)
SELECT d.day, coalesce(v.visits, 0) AS visits, coalesce(v.unique_visitors, 0) AS unique_visitors,
       coalesce(v.paid_visits, 0) AS paid_visits, s.spend, coalesce(l.leads, 0) AS leads,
       coalesce(l.purchases, 0) AS purchases
FROM days d LEFT JOIN v USING (day) LEFT JOIN l USING (day) LEFT JOIN s USING (day)
WHERE d.day IS NOT NULL
ORDER BY d.day
"""

VISITOR_TOTALS_SQL = """
SELECT 'visitors' AS metric_name, count(visitor_id) AS visit_cnt FROM sessions
UNION ALL
SELECT 'unique visitors', count(DISTINCT visitor_id) FROM sessions
"""

DAILY_VISITS_SQL = """
SELECT CAST(visit_date AS DATE) AS visit_date, count(visitor_id) AS visit_count,
       count(DISTINCT visitor_id) AS unique_visitors_count
FROM sessions GROUP BY 1
"""

DAILY_PAID_CHANNELS_SQL = """
SELECT CAST(visit_date AS DATE) AS visit_date, medium, count(medium) AS cnt
FROM sessions WHERE medium <> 'organic'
GROUP BY 1, 2 ORDER BY visit_date, cnt DESC
"""

WEEKLY_PAID_CHANNELS_SQL = """
SELECT CAST(date_trunc('week', visit_date) AS DATE) AS week_num, medium, count(medium) AS cnt
FROM sessions WHERE medium <> 'organic'
GROUP BY 1, 2 ORDER BY week_num, cnt DESC
"""

_DAILY_TRAFFIC = """daily_traffic AS (
    SELECT CAST(visit_date AS DATE) AS visit_date, count(visitor_id) AS visit_cnt FROM sessions GROUP BY 1
)"""

DAILY_TRAFFIC_SQL = f"WITH {_DAILY_TRAFFIC}\nSELECT * FROM daily_traffic ORDER BY visit_date"

SPEND_TRAFFIC_CORRELATION_SQL = f"""WITH {_DAILY_SPEND},
{_DAILY_TRAFFIC}
SELECT {_pearson("CAST(d.spent AS DOUBLE)", "CAST(t.visit_cnt AS DOUBLE)")} AS correlation
FROM daily_spend d LEFT JOIN daily_traffic t ON t.visit_date = d.campaign_date
"""

ORGANIC_SPEND_CORRELATION_SQL = f"""WITH {_DAILY_SPEND},
organic AS (
    SELECT CAST(visit_date AS DATE) AS visit_date, count(visitor_id) AS visit_cnt
    FROM sessions WHERE medium = 'organic' AND visitor_id IS NOT NULL GROUP BY 1
)
SELECT {_pearson("CAST(d.spent AS DOUBLE)", "CAST(o.visit_cnt AS DOUBLE)")} AS correlation
FROM daily_spend d LEFT JOIN organic o ON o.visit_date = d.campaign_date
"""

VISIT_TO_LEAD_RATE_SQL = (
    "SELECT " + _pct("(SELECT count(lead_id) FROM leads)", "(SELECT count(visitor_id) FROM sessions)") + " AS lead_cr"
)

LEAD_TO_PURCHASE_RATE_SQL = (
    "SELECT " + _pct("count(lead_id) FILTER (WHERE status_id = 142)", "count(lead_id)") + " AS purchase_cr FROM leads"
)

VISIT_TO_PURCHASE_RATE_SQL = (
    "SELECT "
    + _pct("(SELECT count(lead_id) FROM leads WHERE status_id = 142)", "(SELECT count(visitor_id) FROM sessions)")
    + " AS visit_purchase_cr"
)

_CONVERSION = f"""WITH {_WINNERS},
conv AS (
    SELECT utm_source, utm_medium, utm_campaign,
           count(DISTINCT visitor_id) AS visitors_count, count(DISTINCT lead_id) AS leads_count,
           count(DISTINCT CASE WHEN status_id = 142 THEN lead_id END) AS purchases_count
    FROM attributed GROUP BY ALL
)
"""

CAMPAIGN_CONVERSION_RATES_SQL = (
    _CONVERSION
    + "SELECT *, "
    + _pct("leads_count", "visitors_count")
    + " AS cr_click_to_lead, "
    + _pct("purchases_count", "leads_count")
    + " AS cr_lead_to_purchase, "
    + _pct("purchases_count", "visitors_count")
    + " AS cr_click_to_purchase FROM conv ORDER BY cr_click_to_lead DESC NULLS FIRST"
)

ATTRIBUTED_FUNNEL_SQL = (
    _CONVERSION
    + """SELECT 'Visitors' AS metric_name, CAST(sum(visitors_count) AS BIGINT) AS cnt FROM conv
UNION ALL SELECT 'Leads', CAST(sum(leads_count) AS BIGINT) FROM conv
UNION ALL SELECT 'Paid Users', CAST(sum(purchases_count) AS BIGINT) FROM conv"""
)

OVERALL_FUNNEL_SQL = """
SELECT 'visitors' AS metric_name, count(visitor_id) AS visit_cnt FROM sessions
UNION ALL SELECT 'leads', count(lead_id) FROM leads
UNION ALL SELECT 'paid_users', count(lead_id) FILTER (WHERE status_id = 142) FROM leads
"""

_CUMULATIVE = """cumulative AS (
    SELECT lead_date, leads, purchases,
           CAST(sum(leads) OVER (ORDER BY lead_date ASC NULLS LAST) AS BIGINT) AS cum_lead,
           CAST(sum(purchases) OVER (ORDER BY lead_date ASC NULLS LAST) AS BIGINT) AS cum_purchase
    FROM (
        SELECT CAST(created_at AS DATE) AS lead_date, count(lead_id) AS leads,
               count(lead_id) FILTER (WHERE status_id = 142) AS purchases
        FROM leads GROUP BY 1
    )
)"""

CUMULATIVE_LEADS_SQL = f"WITH {_CUMULATIVE}\nSELECT * FROM cumulative"

_SHARE = f"""WITH {_CUMULATIVE},
share AS (
    SELECT lead_date, cum_lead, cum_purchase,
           {_pct("cum_purchase", "(SELECT sum(purchases) FROM cumulative)")} AS purchase_percent
    FROM cumulative
)
"""

CUMULATIVE_PURCHASE_SHARE_SQL = _SHARE + "SELECT * FROM share"

PURCHASE_SHARE_THRESHOLD_DAY_SQL = (
    _SHARE
    + "SELECT lead_date, cum_purchase, purchase_percent FROM share WHERE purchase_percent >= 90 "
    + "ORDER BY lead_date ASC NULLS LAST LIMIT 1"
)

SINGLE_WINNER_ATTRIBUTION_SQL = """
WITH ranked AS (
    SELECT visitor_id, visit_date, source, medium, campaign,
           row_number() OVER (
               PARTITION BY visitor_id
               ORDER BY visit_date DESC, source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST
           ) AS rn
    FROM sessions
    WHERE visitor_id IS NOT NULL AND medium <> 'organic'
), winner AS (SELECT * FROM ranked WHERE rn = 1)
SELECT w.visitor_id, CAST(w.visit_date AS DATE) AS visit_date, w.source AS utm_source, w.medium AS utm_medium,
       w.campaign AS utm_campaign, l.lead_id, l.created_at, l.amount, l.status_id
FROM winner w LEFT JOIN leads l ON l.visitor_id = w.visitor_id AND l.created_at >= w.visit_date
"""

LEAD_ASOF_ATTRIBUTION_SQL = """
WITH paid AS (
    SELECT visitor_id, visit_date, source, medium, campaign
    FROM sessions WHERE visitor_id IS NOT NULL AND medium <> 'organic'
), lead_rows AS (
    SELECT row_number() OVER () AS rid, lead_id, visitor_id, created_at, amount, status_id
    FROM leads WHERE visitor_id IS NOT NULL
), candidates AS (
    SELECT l.rid, p.visit_date, p.source, p.medium, p.campaign,
           row_number() OVER (
               PARTITION BY l.rid
               ORDER BY p.visit_date DESC, p.source ASC NULLS LAST, p.medium ASC NULLS LAST, p.campaign ASC NULLS LAST
           ) AS rn
    FROM lead_rows l JOIN paid p
      ON p.visitor_id = l.visitor_id AND p.visit_date <= l.created_at
     AND p.visit_date >= l.created_at - INTERVAL 30 DAY
)
SELECT l.lead_id, l.visitor_id, l.created_at, l.amount, l.status_id, c.visit_date AS click_time,
       c.source AS utm_source, c.medium AS utm_medium, c.campaign AS utm_campaign
FROM lead_rows l LEFT JOIN candidates c ON c.rid = l.rid AND c.rn = 1
"""

LOAD_SESSIONS_SQL = """
SELECT visitor_id, visit_date, landing_page, source, medium, campaign, content, loaded_at,
       CAST(visit_date AS DATE) AS visit_day
FROM sessions
"""

LOAD_LEADS_SQL = "SELECT lead_id, visitor_id, created_at, amount, closing_reason, status_id FROM leads"

LOAD_AD_FEEDS_SQL = """
SELECT 'ya' AS feed, campaign_date, utm_source, utm_medium, utm_campaign, utm_content, daily_spent FROM ya_ads
UNION ALL
SELECT 'vk' AS feed, campaign_date, utm_source, utm_medium, utm_campaign, utm_content, daily_spent FROM vk_ads
"""

MERGE_LEAD_CHANGES_SQL = """
WITH base AS (SELECT DISTINCT * FROM leads),
consistent AS (
    SELECT * FROM base WHERE lead_id IN (SELECT lead_id FROM base GROUP BY lead_id HAVING count(*) = 1)
),
changes AS (
    SELECT DISTINCT lead_id, seq, lower(trim(op)) AS op, status_id, amount, closing_reason
    FROM lead_updates
    WHERE lower(trim(op)) IN ('update', 'delete') AND lead_id IN (SELECT lead_id FROM leads)
),
last_op AS (
    SELECT lead_id, op FROM (
        SELECT lead_id, op, row_number() OVER (PARTITION BY lead_id ORDER BY seq DESC, op DESC) AS rn FROM changes
    ) WHERE rn = 1
),
last_status AS (
    SELECT lead_id, status_id FROM (
        SELECT lead_id, status_id, row_number() OVER (PARTITION BY lead_id ORDER BY seq DESC, status_id DESC) AS rn
        FROM changes WHERE status_id IS NOT NULL
    ) WHERE rn = 1
),
last_amount AS (
    SELECT lead_id, amount FROM (
        SELECT lead_id, amount, row_number() OVER (PARTITION BY lead_id ORDER BY seq DESC, amount DESC) AS rn
        FROM changes WHERE amount IS NOT NULL
    ) WHERE rn = 1
),
last_reason AS (
    SELECT lead_id, closing_reason FROM (
        SELECT lead_id, closing_reason,
               row_number() OVER (PARTITION BY lead_id ORDER BY seq DESC, closing_reason DESC) AS rn
        FROM changes WHERE closing_reason IS NOT NULL
    ) WHERE rn = 1
)
SELECT b.lead_id, b.visitor_id, b.created_at, coalesce(a.amount, b.amount) AS amount,
       coalesce(r.closing_reason, b.closing_reason) AS closing_reason, coalesce(s.status_id, b.status_id) AS status_id
FROM consistent b
LEFT JOIN last_op o USING (lead_id)
LEFT JOIN last_status s USING (lead_id)
LEFT JOIN last_amount a USING (lead_id)
LEFT JOIN last_reason r USING (lead_id)
WHERE o.op IS NULL OR o.op <> 'delete'
"""


# First-touch winners: the sessions at each visitor's earliest paid visit.
FIRST_PAID_ATTRIBUTION_SQL = """
WITH first_time AS (
    SELECT visitor_id, min(visit_date) AS won_at
    FROM sessions
    WHERE medium <> 'organic' AND visitor_id IS NOT NULL
    GROUP BY visitor_id
)
SELECT s.visitor_id, CAST(s.visit_date AS DATE) AS visit_date, s.source AS utm_source,
       s.medium AS utm_medium, s.campaign AS utm_campaign,
       l.lead_id, l.created_at, l.amount, l.status_id
FROM sessions s
JOIN first_time f ON f.visitor_id = s.visitor_id AND f.won_at = s.visit_date
LEFT JOIN leads l ON l.visitor_id = s.visitor_id AND l.created_at >= s.visit_date
"""

CAMPAIGN_PERFORMANCE_BY_CONTENT_SQL = """
WITH winning_time AS (
    SELECT visitor_id, max(visit_date) AS won_at
    FROM sessions
    WHERE medium <> 'organic' AND visitor_id IS NOT NULL
    GROUP BY visitor_id
),
attributed AS (
    SELECT s.visitor_id, CAST(s.visit_date AS DATE) AS visit_date, s.source AS utm_source,
           s.medium AS utm_medium, s.campaign AS utm_campaign, s.content AS utm_content,
           l.lead_id, l.amount, l.status_id
    FROM sessions s
    JOIN winning_time w ON w.visitor_id = s.visitor_id AND w.won_at = s.visit_date
    LEFT JOIN leads l ON l.visitor_id = s.visitor_id AND l.created_at >= s.visit_date
),
feed_rows AS (
    SELECT campaign_date, utm_source, utm_medium, utm_campaign, utm_content, daily_spent FROM ya_ads
    UNION ALL
    SELECT campaign_date, utm_source, utm_medium, utm_campaign, utm_content, daily_spent FROM vk_ads
),
key_spend AS (
    SELECT CAST(campaign_date AS DATE) AS day, utm_source, utm_medium, utm_campaign, utm_content,
           CAST(sum(daily_spent) AS BIGINT) AS total_cost
    FROM feed_rows
    GROUP BY 1, 2, 3, 4, 5
),
measures AS (
    SELECT visit_date, utm_source, utm_medium, utm_campaign, utm_content,
           count(DISTINCT visitor_id) AS visitors_count,
           count(DISTINCT lead_id) AS leads_count,
           count(DISTINCT CASE WHEN status_id = 142 THEN lead_id END) AS purchases_count,
           CAST(sum(amount) AS BIGINT) AS revenue
    FROM attributed
    GROUP BY 1, 2, 3, 4, 5
)
SELECT m.*, k.total_cost
FROM measures m
LEFT JOIN key_spend k
  ON k.day = m.visit_date AND k.utm_source = m.utm_source AND k.utm_medium = m.utm_medium
 AND k.utm_campaign = m.utm_campaign AND k.utm_content = m.utm_content
ORDER BY revenue DESC NULLS LAST, visit_date, visitors_count DESC NULLS LAST,
         utm_source, utm_medium, utm_campaign, utm_content
"""

LEAD_TIME_TO_CLOSE_SQL = f"""WITH {_WINNERS},
closes AS (
    SELECT lead_id, min(changed_at) AS closed_at
    FROM lead_updates
    WHERE lower(trim(op)) = 'update' AND status_id = 142
    GROUP BY lead_id
),
per_lead AS (
    SELECT a.utm_source, a.utm_medium, a.utm_campaign, a.lead_id,
           date_diff('day', a.visit_date, CAST(a.created_at AS DATE)) AS days_to_lead,
           CAST(a.created_at AS DATE) AS lead_day,
           bool_or(coalesce(a.status_id = 142, false)) AS won,
           min(c.closed_at) AS closed_at
    FROM attributed a
    LEFT JOIN closes c ON c.lead_id = a.lead_id
    WHERE a.lead_id IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6
),
timed AS (
    SELECT *, CASE WHEN won THEN date_diff('day', lead_day, CAST(closed_at AS DATE)) END AS days_to_close
    FROM per_lead
)
SELECT utm_source, utm_medium, utm_campaign,
       count(DISTINCT lead_id) AS leads_count,
       median(days_to_lead) AS median_days_to_lead,
       count(DISTINCT CASE WHEN won THEN lead_id END) AS purchases_count,
       count(DISTINCT CASE WHEN days_to_close IS NOT NULL THEN lead_id END) AS timed_purchases_count,
       CAST(median(days_to_close) AS DOUBLE) AS median_days_to_close
FROM timed
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
"""

ATTRIBUTION_MODEL_COMPARISON_SQL = """
WITH paid_times AS (
    SELECT visitor_id, min(visit_date) AS first_at, max(visit_date) AS last_at
    FROM sessions
    WHERE medium <> 'organic' AND visitor_id IS NOT NULL
    GROUP BY visitor_id
),
credited AS (
    SELECT 'first' AS model, s.visitor_id, s.source AS utm_source, s.medium AS utm_medium,
           s.campaign AS utm_campaign, l.lead_id, l.amount, l.status_id
    FROM sessions s
    JOIN paid_times p ON p.visitor_id = s.visitor_id AND p.first_at = s.visit_date
    LEFT JOIN leads l ON l.visitor_id = s.visitor_id AND l.created_at >= s.visit_date
    UNION ALL
    SELECT 'last', s.visitor_id, s.source, s.medium, s.campaign, l.lead_id, l.amount, l.status_id
    FROM sessions s
    JOIN paid_times p ON p.visitor_id = s.visitor_id AND p.last_at = s.visit_date
    LEFT JOIN leads l ON l.visitor_id = s.visitor_id AND l.created_at >= s.visit_date
)
SELECT utm_source, utm_medium, utm_campaign,
       count(DISTINCT CASE WHEN model = 'first' THEN visitor_id END) AS first_touch_visitors_count,
       count(DISTINCT CASE WHEN model = 'first' THEN lead_id END) AS first_touch_leads_count,
       count(DISTINCT CASE WHEN model = 'first' AND status_id = 142 THEN lead_id END)
           AS first_touch_purchases_count,
       CAST(sum(CASE WHEN model = 'first' THEN amount END) AS BIGINT) AS first_touch_revenue,
       count(DISTINCT CASE WHEN model = 'last' THEN visitor_id END) AS last_touch_visitors_count,
       count(DISTINCT CASE WHEN model = 'last' THEN lead_id END) AS last_touch_leads_count,
       count(DISTINCT CASE WHEN model = 'last' AND status_id = 142 THEN lead_id END)
           AS last_touch_purchases_count,
       CAST(sum(CASE WHEN model = 'last' THEN amount END) AS BIGINT) AS last_touch_revenue
FROM credited
GROUP BY utm_source, utm_medium, utm_campaign
ORDER BY 1, 2, 3
"""

# Linear multi-touch credit: every paid visit in the 30 days up to a lead counts once.
_LINEAR_CREDIT = """
lead_rows AS (
    SELECT lead_id, visitor_id, created_at,
           bool_or(coalesce(status_id = 142, false)) AS won,
           max(CASE WHEN status_id = 142 THEN amount END) AS won_amount
    FROM leads
    WHERE visitor_id IS NOT NULL
    GROUP BY lead_id, visitor_id, created_at
),
touches AS (
    SELECT l.lead_id, l.visitor_id, l.created_at, s.source AS utm_source, s.medium AS utm_medium,
           s.campaign AS utm_campaign, count(*) AS touches
    FROM lead_rows l
    JOIN sessions s
      ON s.visitor_id = l.visitor_id AND s.medium <> 'organic'
     AND s.visit_date <= l.created_at AND s.visit_date >= l.created_at - INTERVAL 30 DAY
    GROUP BY 1, 2, 3, 4, 5, 6
),
credit AS (
    SELECT l.lead_id, l.visitor_id, l.created_at, l.won, l.won_amount,
           t.utm_source, t.utm_medium, t.utm_campaign,
           coalesce(t.touches, 0) AS touches,
           coalesce(sum(t.touches) OVER (PARTITION BY l.lead_id, l.visitor_id, l.created_at), 0) AS lead_touches,
           coalesce(t.touches / sum(t.touches) OVER (PARTITION BY l.lead_id, l.visitor_id, l.created_at), 1.0)
               AS share
    FROM lead_rows l
    LEFT JOIN touches t
      ON t.lead_id IS NOT DISTINCT FROM l.lead_id AND t.visitor_id = l.visitor_id
     AND t.created_at IS NOT DISTINCT FROM l.created_at
)"""

LINEAR_ATTRIBUTION_SQL = f"WITH {_LINEAR_CREDIT}\nSELECT * FROM credit"

LINEAR_CAMPAIGN_CREDIT_SQL = f"""WITH {_LINEAR_CREDIT},
parts AS (
    SELECT utm_source, utm_medium, utm_campaign,
           (CAST(touches AS HUGEINT) * 2000000 + lead_touches) // (2 * lead_touches) AS lead_part,
           CASE WHEN won THEN (CAST(touches AS HUGEINT) * 2000000 + lead_touches) // (2 * lead_touches)
                ELSE 0 END AS purchase_part,
           (CAST(won_amount AS HUGEINT) * touches * 2000000 + lead_touches) // (2 * lead_touches) AS revenue_part
    FROM credit
    WHERE touches > 0
)
SELECT utm_source, utm_medium, utm_campaign,
       CAST(CAST(sum(lead_part) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS credited_leads,
       CAST(CAST(sum(purchase_part) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS credited_purchases,
       CAST(CAST(sum(revenue_part) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS credited_revenue
FROM parts
GROUP BY 1, 2, 3
ORDER BY credited_revenue DESC NULLS LAST, utm_source, utm_medium, utm_campaign
"""

NEW_AND_RETURNING_VISITORS_SQL = """
WITH pairs AS (
    SELECT DISTINCT visitor_id, CAST(visit_date AS DATE) AS visit_date
    FROM sessions
    WHERE visitor_id IS NOT NULL
),
firsts AS (
    SELECT visitor_id, min(visit_date) AS first_day FROM pairs GROUP BY visitor_id
)
SELECT p.visit_date,
       count(*) AS visitors_count,
       count(*) FILTER (WHERE f.first_day = p.visit_date) AS new_visitors,
       count(*) FILTER (WHERE f.first_day < p.visit_date) AS returning_visitors
FROM pairs p
JOIN firsts f ON f.visitor_id = p.visitor_id
GROUP BY p.visit_date
ORDER BY p.visit_date
"""

# Time-decay credit: a paid visit in the 30 days up to a lead weighs 2^(-age / 7 days).
_DECAY_CREDIT = """
lead_rows AS (
    SELECT lead_id, visitor_id, created_at,
           bool_or(coalesce(status_id = 142, false)) AS won,
           max(CASE WHEN status_id = 142 THEN amount END) AS won_amount
    FROM leads
    WHERE visitor_id IS NOT NULL
    GROUP BY lead_id, visitor_id, created_at
),
touches AS (
    SELECT l.lead_id, l.visitor_id, l.created_at, s.source AS utm_source, s.medium AS utm_medium,
           s.campaign AS utm_campaign, count(*) AS touches,
           sum(pow(2.0, -date_diff('microsecond', s.visit_date, l.created_at) / 604800000000.0)) AS weight
    FROM lead_rows l
    JOIN sessions s
      ON s.visitor_id = l.visitor_id AND s.medium <> 'organic'
     AND s.visit_date <= l.created_at AND s.visit_date >= l.created_at - INTERVAL 30 DAY
    GROUP BY 1, 2, 3, 4, 5, 6
),
credit AS (
    SELECT l.lead_id, l.visitor_id, l.created_at, l.won, l.won_amount,
           t.utm_source, t.utm_medium, t.utm_campaign,
           coalesce(t.touches, 0) AS touches,
           round(coalesce(t.weight, 0.0), 9) AS weight,
           coalesce(t.weight / sum(t.weight) OVER (PARTITION BY l.lead_id, l.visitor_id, l.created_at), 1.0)
               AS share
    FROM lead_rows l
    LEFT JOIN touches t
      ON t.lead_id IS NOT DISTINCT FROM l.lead_id AND t.visitor_id = l.visitor_id
     AND t.created_at IS NOT DISTINCT FROM l.created_at
)"""

TIME_DECAY_ATTRIBUTION_SQL = f"WITH {_DECAY_CREDIT}\nSELECT * FROM credit"

TIME_DECAY_CAMPAIGN_CREDIT_SQL = f"""WITH {_DECAY_CREDIT}
SELECT utm_source, utm_medium, utm_campaign,
       round(sum(share), 6) AS credited_leads,
       round(sum(CASE WHEN won THEN share ELSE 0.0 END), 6) AS credited_purchases,
       round(sum(share * won_amount), 2) AS credited_revenue
FROM credit
WHERE touches > 0
GROUP BY 1, 2, 3
ORDER BY credited_revenue DESC NULLS LAST, utm_source, utm_medium, utm_campaign
"""

# Conversion path length: paid visits in the 30 days up to each lead, brute force.
PATH_LENGTH_DISTRIBUTION_SQL = """
WITH lead_rows AS (
    SELECT lead_id, visitor_id, created_at,
           bool_or(coalesce(status_id = 142, false)) AS won,
           max(CASE WHEN status_id = 142 THEN amount END) AS won_amount
    FROM leads
    WHERE visitor_id IS NOT NULL
    GROUP BY lead_id, visitor_id, created_at
),
paths AS (
    SELECT l.lead_id, l.visitor_id, l.created_at, l.won, l.won_amount, count(s.visitor_id) AS path_length
    FROM lead_rows l
    LEFT JOIN sessions s
      ON s.visitor_id = l.visitor_id AND s.medium <> 'organic'
     AND s.visit_date <= l.created_at AND s.visit_date >= l.created_at - INTERVAL 30 DAY
    GROUP BY 1, 2, 3, 4, 5
)
SELECT path_length,
       count(*) AS leads_count,
       count(*) FILTER (WHERE won) AS purchases_count,
       sum(won_amount) AS revenue,
       """ + _pct("count(*) FILTER (WHERE won)", "count(*)") + """ AS purchase_rate
FROM paths
GROUP BY path_length
ORDER BY path_length
"""

# Assisted conversions: per campaign key, leads it closed as the latest paid visit in the 30
# days up to the lead (ties to the smallest key, NULLs last) and leads it only assisted.
ASSISTED_CONVERSIONS_SQL = """
WITH lead_rows AS (
    SELECT lead_id, visitor_id, created_at, bool_or(coalesce(status_id = 142, false)) AS won
    FROM leads
    WHERE visitor_id IS NOT NULL
    GROUP BY lead_id, visitor_id, created_at
),
touches AS (
    SELECT l.lead_id, l.visitor_id, l.created_at, l.won, s.visit_date,
           s.source AS utm_source, s.medium AS utm_medium, s.campaign AS utm_campaign
    FROM lead_rows l
    JOIN sessions s
      ON s.visitor_id = l.visitor_id AND s.medium <> 'organic'
     AND s.visit_date <= l.created_at AND s.visit_date >= l.created_at - INTERVAL 30 DAY
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY lead_id, visitor_id, created_at
        ORDER BY visit_date DESC, utm_source NULLS LAST, utm_medium NULLS LAST, utm_campaign NULLS LAST
    ) AS rn
    FROM touches
),
lasts AS (
    SELECT lead_id, visitor_id, created_at,
           utm_source AS last_source, utm_medium AS last_medium, utm_campaign AS last_campaign
    FROM ranked
    WHERE rn = 1
),
lead_keys AS (
    SELECT DISTINCT lead_id, visitor_id, created_at, won, utm_source, utm_medium, utm_campaign FROM touches
),
flagged AS (
    SELECT k.*,
           k.utm_source IS NOT DISTINCT FROM l.last_source AND k.utm_medium IS NOT DISTINCT FROM l.last_medium
           AND k.utm_campaign IS NOT DISTINCT FROM l.last_campaign AS is_last
    FROM lead_keys k
    JOIN lasts l
      ON l.lead_id IS NOT DISTINCT FROM k.lead_id AND l.visitor_id = k.visitor_id
     AND l.created_at IS NOT DISTINCT FROM k.created_at
)
SELECT utm_source, utm_medium, utm_campaign,
       count(*) FILTER (WHERE is_last) AS last_touch_leads,
       count(*) FILTER (WHERE NOT is_last) AS assisted_leads,
       count(*) FILTER (WHERE is_last AND won) AS last_touch_purchases,
       count(*) FILTER (WHERE NOT is_last AND won) AS assisted_purchases,
       """ + _ratio("count(*) FILTER (WHERE NOT is_last)", "count(*) FILTER (WHERE is_last)") + """ AS assist_ratio
FROM flagged
GROUP BY 1, 2, 3
ORDER BY assisted_leads DESC, utm_source NULLS LAST, utm_medium NULLS LAST, utm_campaign NULLS LAST
"""

# Position-based (U-shaped) credit over the paid visits in the 30 days up to each lead: the visits at
# the first instant share 40%, those at the last instant 40%, those between 20%; with nothing between,
# 50% each; with one instant, by visit count.
_POSITION_CREDIT = """
lead_rows AS (
    SELECT lead_id, visitor_id, created_at,
           bool_or(coalesce(status_id = 142, false)) AS won,
           max(CASE WHEN status_id = 142 THEN amount END) AS won_amount
    FROM leads
    WHERE visitor_id IS NOT NULL
    GROUP BY lead_id, visitor_id, created_at
),
visits AS (
    SELECT l.lead_id, l.visitor_id, l.created_at, s.visit_date,
           s.source AS utm_source, s.medium AS utm_medium, s.campaign AS utm_campaign,
           min(s.visit_date) OVER lead_w AS first_t, max(s.visit_date) OVER lead_w AS last_t,
           count(*) OVER lead_w AS n
    FROM lead_rows l
    JOIN sessions s
      ON s.visitor_id = l.visitor_id AND s.medium <> 'organic'
     AND s.visit_date <= l.created_at AND s.visit_date >= l.created_at - INTERVAL 30 DAY
    WINDOW lead_w AS (PARTITION BY l.lead_id, l.visitor_id, l.created_at)
),
ends AS (
    SELECT *,
           count(*) FILTER (WHERE visit_date = first_t) OVER lead_w AS n_first,
           count(*) FILTER (WHERE visit_date = last_t) OVER lead_w AS n_last
    FROM visits
    WINDOW lead_w AS (PARTITION BY lead_id, visitor_id, created_at)
),
keyed AS (
    SELECT lead_id, visitor_id, created_at, utm_source, utm_medium, utm_campaign,
           count(*) AS touches,
           count(*) FILTER (WHERE visit_date = first_t) AS first_touches,
           count(*) FILTER (WHERE visit_date = last_t) AS last_touches,
           any_value(n) AS n, any_value(n_first) AS n_first, any_value(n_last) AS n_last,
           any_value(first_t = last_t) AS one_instant
    FROM ends
    GROUP BY 1, 2, 3, 4, 5, 6
),
credit AS (
    SELECT l.lead_id, l.visitor_id, l.created_at, l.won, l.won_amount,
           k.utm_source, k.utm_medium, k.utm_campaign,
           coalesce(k.touches, 0) AS touches,
           coalesce(k.first_touches, 0) AS first_touches,
           coalesce(k.last_touches, 0) AS last_touches,
           CASE WHEN k.touches IS NULL THEN 1.0
                WHEN k.one_instant THEN k.touches / k.n
                WHEN k.n = k.n_first + k.n_last
                    THEN 0.5 * (k.first_touches / k.n_first) + 0.5 * (k.last_touches / k.n_last)
                ELSE 0.4 * (k.first_touches / k.n_first) + 0.4 * (k.last_touches / k.n_last)
                     + 0.2 * ((k.touches - k.first_touches - k.last_touches) / (k.n - k.n_first - k.n_last))
           END AS share
    FROM lead_rows l
    LEFT JOIN keyed k
      ON k.lead_id IS NOT DISTINCT FROM l.lead_id AND k.visitor_id = l.visitor_id
     AND k.created_at IS NOT DISTINCT FROM l.created_at
)"""

POSITION_BASED_ATTRIBUTION_SQL = f"WITH {_POSITION_CREDIT}\nSELECT * FROM credit"

POSITION_BASED_CAMPAIGN_CREDIT_SQL = f"""WITH {_POSITION_CREDIT}
SELECT utm_source, utm_medium, utm_campaign,
       round(sum(share), 6) AS credited_leads,
       round(sum(CASE WHEN won THEN share ELSE 0.0 END), 6) AS credited_purchases,
       round(sum(share * won_amount), 2) AS credited_revenue
FROM credit
WHERE touches > 0
GROUP BY 1, 2, 3
ORDER BY credited_revenue DESC NULLS LAST, utm_source, utm_medium, utm_campaign
"""


UNATTRIBUTED_LEADS_SQL = """
WITH visitors AS (
    SELECT visitor_id, max(CASE WHEN medium <> 'organic' THEN visit_date END) AS last_visit
    FROM sessions WHERE visitor_id IS NOT NULL GROUP BY visitor_id
),
explained AS (
    SELECT l.lead_id, l.visitor_id, l.created_at, l.amount, l.status_id, v.last_visit,
           CASE WHEN l.visitor_id IS NULL THEN 'no visitor'
                WHEN v.visitor_id IS NULL THEN 'unknown visitor'
                WHEN v.last_visit IS NULL THEN 'no paid visit'
                WHEN l.created_at < v.last_visit THEN 'before last paid visit' END AS reason
    FROM leads l LEFT JOIN visitors v ON v.visitor_id = l.visitor_id
)
SELECT lead_id, visitor_id, created_at, amount, status_id, reason, last_visit FROM explained WHERE reason IS NOT NULL
"""

LEAD_HISTORY_SQL = """
WITH base AS (SELECT * FROM (SELECT DISTINCT * FROM leads) QUALIFY count(*) OVER (PARTITION BY lead_id) = 1),
events AS (
    SELECT lead_id, -1 AS seq, created_at AS valid_from, false AS is_deleted, visitor_id, status_id, amount, closing_reason
    FROM base
    UNION ALL
    SELECT lead_id, seq, changed_at, coalesce(lower(trim(op)) = 'delete', false), NULL, status_id, amount, closing_reason
    FROM (SELECT DISTINCT * FROM lead_updates) WHERE lead_id IN (SELECT lead_id FROM base)
)
SELECT lead_id, row_number() OVER lead - 1 AS version, valid_from, lead(valid_from) OVER lead AS valid_to, is_deleted,
       last_value(visitor_id IGNORE NULLS) OVER lead AS visitor_id, last_value(status_id IGNORE NULLS) OVER lead AS status_id,
       last_value(amount IGNORE NULLS) OVER lead AS amount, last_value(closing_reason IGNORE NULLS) OVER lead AS closing_reason
FROM events WINDOW lead AS (PARTITION BY lead_id ORDER BY seq)
"""

CLEAN_SESSIONS_SQL = """
WITH visits AS (
    SELECT DISTINCT visitor_id, visit_date, landing_page, nullif(lower(trim(source, ' ')), '') AS source,
           nullif(lower(trim(medium, ' ')), '') AS medium, nullif(lower(trim(campaign, ' ')), '') AS campaign,
           nullif(lower(trim(content, ' ')), '') AS content, loaded_at, CAST(visit_date AS DATE) AS visit_day
    FROM sessions
),
automated AS (SELECT visitor_id FROM visits WHERE visitor_id IS NOT NULL GROUP BY visitor_id, visit_day HAVING count(*) > 50)
SELECT * FROM visits WHERE visitor_id IS NULL OR visitor_id NOT IN (SELECT visitor_id FROM automated)
"""

CLEAN_AD_SPEND_SQL = """
WITH delivered AS (
    SELECT 'ya' AS feed, * FROM (SELECT DISTINCT * FROM ya_ads)
    UNION ALL
    SELECT 'vk' AS feed, * FROM (SELECT DISTINCT * FROM vk_ads)
),
entries AS (
    SELECT feed, CAST(campaign_date AS DATE) AS campaign_date, nullif(lower(trim(utm_source, ' ')), '') AS utm_source,
           nullif(lower(trim(utm_medium, ' ')), '') AS utm_medium, nullif(lower(trim(utm_campaign, ' ')), '') AS utm_campaign,
           nullif(lower(trim(utm_content, ' ')), '') AS utm_content, daily_spent
    FROM delivered
),
typical AS (
    SELECT feed, utm_campaign, quantile_disc(abs(daily_spent), 0.5) AS typical
    FROM entries WHERE daily_spent <> 0 GROUP BY feed, utm_campaign
)
SELECT e.feed, campaign_date, utm_source, utm_medium, e.utm_campaign, utm_content, CAST(sum(daily_spent) AS BIGINT) AS daily_spent
FROM entries e LEFT JOIN typical t ON t.feed = e.feed AND t.utm_campaign IS NOT DISTINCT FROM e.utm_campaign
WHERE coalesce(abs(daily_spent) <= 100 * typical, true)
GROUP BY e.feed, campaign_date, utm_source, utm_medium, e.utm_campaign, utm_content
"""

VISITOR_COHORTS_SQL = """
WITH firsts AS (
    SELECT visitor_id, min(visit_date) AS first_visit, CAST(date_trunc('week', min(visit_date)) AS DATE) AS cohort_week
    FROM sessions WHERE visitor_id IS NOT NULL GROUP BY visitor_id
),
active AS (
    SELECT cohort_week, CAST(date_trunc('week', visit_date) AS DATE) AS week, count(DISTINCT visitor_id) AS active_visitors
    FROM sessions JOIN firsts USING (visitor_id) GROUP BY ALL
),
counted AS (
    SELECT cohort_week, CAST(date_trunc('week', created_at) AS DATE) AS week, count(DISTINCT lead_id) AS leads_count,
           count(DISTINCT CASE WHEN status_id = 142 THEN lead_id END) AS purchases_count, CAST(sum(amount) AS BIGINT) AS revenue
    FROM leads JOIN firsts USING (visitor_id) WHERE created_at >= first_visit GROUP BY ALL
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS BIGINT) AS week_number, cohort_size,
       coalesce(active_visitors, 0) AS active_visitors, coalesce(leads_count, 0) AS leads_count,
       coalesce(purchases_count, 0) AS purchases_count, revenue
FROM active FULL JOIN counted USING (cohort_week, week)
JOIN (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week) USING (cohort_week)
ORDER BY cohort_week, week_number
"""

CAMPAIGN_CLOSING_REASONS_SQL = f"""WITH {_WINNERS},
reasons AS (
    SELECT *, nullif(nfc_normalize(lower(trim(closing_reason, ' '))), '') AS reason FROM credited WHERE lead_id IS NOT NULL
),
totals AS (
    SELECT utm_source, utm_medium, utm_campaign, count(DISTINCT lead_id) AS total
    FROM reasons GROUP BY utm_source, utm_medium, utm_campaign
),
counted AS (
    SELECT utm_source, utm_medium, utm_campaign, reason, count(DISTINCT lead_id) AS leads_count,
           count(DISTINCT CASE WHEN status_id = 142 THEN lead_id END) AS purchases_count
    FROM reasons GROUP BY utm_source, utm_medium, utm_campaign, reason
)
SELECT c.*, {_pct("leads_count", "total")} AS lead_share
FROM counted c JOIN totals t ON t.utm_source IS NOT DISTINCT FROM c.utm_source
    AND t.utm_medium IS NOT DISTINCT FROM c.utm_medium AND t.utm_campaign IS NOT DISTINCT FROM c.utm_campaign
"""

CONVERSION_PATHS_SQL = """
WITH buyers AS (
    SELECT visitor_id, min(created_at) AS first_sale, sum(amount) AS revenue
    FROM (SELECT DISTINCT * FROM leads) WHERE status_id = 142 AND visitor_id IS NOT NULL GROUP BY visitor_id
),
visits AS (
    SELECT visitor_id, first_sale, revenue, visit_date, source, medium, coalesce(source, '(none)') || '/' || medium AS step,
           lag(step) OVER (PARTITION BY visitor_id ORDER BY visit_date, source NULLS LAST, medium) AS before
    FROM sessions JOIN buyers USING (visitor_id) WHERE medium <> 'organic' AND visit_date <= first_sale
),
paths AS (
    SELECT visitor_id, revenue, date_diff('microsecond', min(visit_date), first_sale) / 86400000000 AS days,
           string_agg(step, ' > ' ORDER BY visit_date, source NULLS LAST, medium) FILTER (WHERE before IS DISTINCT FROM step) AS path
    FROM visits GROUP BY visitor_id, revenue, first_sale
)
SELECT path, count(*) AS buyers, CAST(sum(revenue) AS BIGINT) AS revenue, avg(days) AS mean_days FROM paths GROUP BY path ORDER BY buyers DESC
"""

LANDING_PAGE_PERFORMANCE_SQL = f"""
WITH visits AS (SELECT visitor_id, visit_date, regexp_extract(landing_page, '^[^?&#]*') AS page FROM sessions),
landed AS (SELECT visitor_id, visit_date, min(page) AS page FROM visits WHERE visitor_id IS NOT NULL GROUP BY visitor_id, visit_date),
credited AS (
    SELECT v.page, count(DISTINCT lead_id) AS leads, count(DISTINCT CASE WHEN status_id = 142 THEN lead_id END) AS purchases,
           CAST(sum(amount) AS BIGINT) AS revenue
    FROM leads l ASOF JOIN landed v ON l.visitor_id = v.visitor_id AND l.created_at >= v.visit_date GROUP BY v.page
),
visited AS (SELECT page, count(visitor_id) AS visits, count(DISTINCT visitor_id) AS visitors_count FROM visits GROUP BY page)
SELECT page, visits, visitors_count, coalesce(leads, 0) AS leads_count, coalesce(purchases, 0) AS purchases_count, revenue,
       {_pct("coalesce(leads, 0)", "visitors_count")} AS cr_visitor_to_lead
FROM visited LEFT JOIN credited USING (page)
"""

CONVERSION_UPLOAD_SQL = f"""
WITH history AS ({LEAD_HISTORY_SQL}),
versions AS (SELECT *, coalesce(status_id = 142, false) AND NOT is_deleted AS is_sale FROM history),
sales AS (
    SELECT lead_id, any_value(visitor_id) AS visitor_id, min(valid_from) FILTER (WHERE version = 0) AS created_at,
           arg_min(valid_from, version) FILTER (WHERE is_sale) AS sold_at, max(version) FILTER (WHERE is_sale) AS last_sale,
           max(version) > last_sale AS is_withdrawn
    FROM versions GROUP BY lead_id HAVING bool_or(is_sale)
),
clicks AS (
    SELECT s.lead_id, s.visitor_id, s.created_at, v.visit_date AS click_time, v.source AS utm_source, v.medium AS utm_medium,
           v.campaign AS utm_campaign, v.content AS utm_content, s.sold_at, s.last_sale, s.is_withdrawn
    FROM sales s JOIN sessions v ON v.visitor_id = s.visitor_id AND v.medium <> 'organic'
        AND v.visit_date BETWEEN s.created_at - INTERVAL 30 DAY AND s.created_at
    QUALIFY row_number() OVER (PARTITION BY s.lead_id ORDER BY v.visit_date DESC, v.source NULLS LAST, v.medium, v.campaign NULLS LAST, v.content NULLS LAST) = 1
)
SELECT c.lead_id, c.visitor_id, created_at, click_time, utm_source, utm_medium, utm_campaign, utm_content, sold_at, amount, is_withdrawn
FROM clicks c JOIN history h ON h.lead_id = c.lead_id AND h.version = c.last_sale
"""

REPORT_RESTATEMENTS_SQL = """
WITH days AS (SELECT CAST(loaded_at AS DATE) AS as_of_day FROM sessions UNION SELECT CAST(created_at AS DATE) FROM leads),
winning AS (
    SELECT as_of_day, visitor_id, max(visit_date) AS won_at FROM days JOIN sessions ON CAST(loaded_at AS DATE) <= as_of_day
    WHERE medium <> 'organic' AND visitor_id IS NOT NULL GROUP BY as_of_day, visitor_id
),
credited AS (
    SELECT as_of_day, CAST(won_at AS DATE) AS visit_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
           w.visitor_id, lead_id, status_id, amount
    FROM winning w JOIN sessions s ON s.visitor_id = w.visitor_id AND s.visit_date = won_at AND CAST(loaded_at AS DATE) <= as_of_day
    LEFT JOIN leads l ON l.visitor_id = w.visitor_id AND created_at >= won_at AND CAST(created_at AS DATE) <= as_of_day
),
figures AS (
    SELECT as_of_day, visit_date, utm_source, utm_medium, utm_campaign, count(DISTINCT visitor_id) AS visitors_count,
           count(DISTINCT lead_id) AS leads_count, count(DISTINCT CASE WHEN status_id = 142 THEN lead_id END) AS purchases_count,
           CAST(sum(amount) AS BIGINT) AS revenue
    FROM credited GROUP BY ALL
),
every_day AS (
    SELECT d.as_of_day, g.*, coalesce(visitors_count, 0) AS visitors_count, coalesce(leads_count, 0) AS leads_count,
           coalesce(purchases_count, 0) AS purchases_count, revenue
    FROM (SELECT DISTINCT visit_date, utm_source, utm_medium, utm_campaign FROM figures) g CROSS JOIN days d
    LEFT JOIN figures f ON f.as_of_day = d.as_of_day AND f.visit_date = g.visit_date AND f.utm_source IS NOT DISTINCT FROM g.utm_source
        AND f.utm_medium IS NOT DISTINCT FROM g.utm_medium AND f.utm_campaign IS NOT DISTINCT FROM g.utm_campaign
)
SELECT * FROM every_day
WINDOW days_of_group AS (PARTITION BY visit_date, utm_source, utm_medium, utm_campaign ORDER BY as_of_day)
QUALIFY visitors_count <> lag(visitors_count, 1, 0) OVER days_of_group OR leads_count <> lag(leads_count, 1, 0) OVER days_of_group
    OR purchases_count <> lag(purchases_count, 1, 0) OVER days_of_group OR revenue IS DISTINCT FROM lag(revenue) OVER days_of_group
"""
