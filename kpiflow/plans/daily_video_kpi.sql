-- Daily video KPIs of the site feed, stated independently in DuckDB SQL over
-- views named after the tables. The rule bodies are those of the
-- 'warehouse_main' worksheet of the shipped rule sheet, written out inline.
WITH kept AS (
  SELECT * FROM video_hits
  WHERE feed = 'site'
    AND NOT coalesce(partner_cd IN ('portalone|syn', 'newswire|syn', 'searchco|syn',
                                    'clipshare|syn', 'boxstream|syn', '-'), false)
    AND NOT coalesce(report_suite = 'intl_suite_ca', false)
    AND NOT coalesce(brand_nm LIKE 'citynews_site_%', false)
    AND NOT coalesce(brand_nm LIKE '%sports_site_%', false)
),
joined AS (
  SELECT h.*, c.video_title, c.series_nm, c.primary_category_nm, c.category_level1_nm,
         c.content_owner_nm, c.length_sec, c.air_ts_utc, c.updated_ts,
         CAST(timezone('America/New_York', c.air_ts_utc) AS DATE) AS air_date_et
  FROM kept h LEFT JOIN video_catalog c ON c.video_guid = h.video_guid
),
s1 AS (
  SELECT *,
    CASE WHEN duration_sec < 0 THEN 0 WHEN duration_sec > 14400 THEN 14400 ELSE duration_sec END AS watch_sec,
    coalesce(ad_duration_sec, 0) AS watch_ad_sec,
    CASE WHEN report_suite = 'us_main' THEN 'US' ELSE 'Other' END AS region,
    CASE WHEN partner_cd LIKE '%|tve' THEN split_part(partner_cd, '|', 1) END AS tv_provider,
    CASE WHEN partner_cd LIKE '%|syn' THEN 'syndicated' ELSE 'owned' END AS distribution,
    CASE WHEN device_type_nm = 'desktop' THEN 'web' WHEN device_type_nm = 'tv' THEN 'ctv' ELSE 'app' END AS platform,
    CASE WHEN primary_category_nm = 'Live Events' THEN 'live' ELSE 'vod' END AS episode_type
  FROM joined
),
s2 AS (
  SELECT *,
    watch_sec + watch_ad_sec AS total_sec,
    CASE WHEN episode_type = 'live' AND watch_sec > 600 THEN 'Y' WHEN episode_type = 'vod' AND watch_sec * 10 > length_sec THEN 'Y' ELSE 'N' END AS qualified,
    CASE WHEN distribution = 'syndicated' THEN split_part(partner_cd, '|', 1) ELSE 'none' END AS partner,
    CASE WHEN length_sec >= 1200 THEN 'full episode' WHEN length_sec < 1200 THEN 'clip' END AS video_form,
    CASE WHEN behind_paywall_ind = 1 THEN 'paid' ELSE 'free' END AS paywall,
    CASE WHEN user_status_cd = 'subscriber' THEN 'Y' ELSE 'N' END AS subscriber,
    coalesce(mobile_device_nm, device_type_nm, 'unknown') AS device,
    coalesce(series_nm, 'unmatched') AS series_group,
    CASE WHEN video_guid IS NULL OR video_guid = 'unknown' THEN 'Y' ELSE 'N' END AS discard
  FROM s1
),
s3 AS (
  SELECT * REPLACE (CASE WHEN episode_type = 'live' THEN video_init_cnt ELSE media_start_cnt END AS media_start_cnt),
    coalesce(category_level1_nm, 'other') AS daypart
  FROM s2
),
s4 AS (
  SELECT *,
    CASE WHEN air_date_et >= DATE '2024-09-01' THEN 'current' WHEN air_date_et >= DATE '2023-09-01' THEN 'prior' WHEN air_date_et IS NOT NULL THEN 'library' END AS season,
    CASE WHEN content_owner_nm = 'studio' THEN 'Y' ELSE 'N' END AS entertainment
  FROM s3
)
SELECT day_dt, region, distribution, device, platform, tv_provider, partner, series_group,
       episode_type, video_form, paywall, subscriber, discard, daypart, qualified, season,
       entertainment,
       CAST(sum(media_start_cnt) AS BIGINT) AS streams,
       CAST(sum(watch_sec) AS DOUBLE) / 60 AS watch_min,
       CAST(sum(total_sec) AS DOUBLE) / 60 AS total_min,
       CAST(sum(CASE WHEN media_start_cnt > 0 THEN length_sec ELSE 0 END) AS DOUBLE) / 60 AS available_min
FROM s4
GROUP BY ALL
