-- Rule-derived rows of the three title scopes: each feed with its worksheet and
-- both feeds under 'all_feeds', stated independently in DuckDB SQL.
WITH s_kept AS (
  SELECT * FROM video_hits
  WHERE feed IN ('site')
    AND NOT coalesce(partner_cd IN ('portalone|syn', 'newswire|syn', 'searchco|syn',
                                    'clipshare|syn', 'boxstream|syn', '-'), false)
    AND NOT coalesce(report_suite = 'intl_suite_ca', false)
    AND NOT coalesce(brand_nm LIKE 'citynews_site_%', false)
    AND NOT coalesce(brand_nm LIKE '%sports_site_%', false)
),
s_s0 AS (
  SELECT h.*, 'site' AS scope, c.video_title, c.series_nm, c.primary_category_nm,
         c.category_level1_nm, c.content_owner_nm, c.length_sec, c.air_ts_utc, c.updated_ts,
         CAST(timezone('America/New_York', c.air_ts_utc) AS DATE) AS air_date_et
  FROM s_kept h LEFT JOIN video_catalog c ON c.video_guid = h.video_guid
),
s_s1 AS (
  SELECT *,
    CASE WHEN duration_sec < 0 THEN 0 WHEN duration_sec > 10800 THEN 10800 ELSE duration_sec END AS watch_sec,
    coalesce(ad_duration_sec, 0) AS watch_ad_sec,
    CASE WHEN report_suite = 'us_main' THEN 'US' ELSE 'Other' END AS region,
    CASE WHEN partner_cd LIKE '%|tve' THEN split_part(partner_cd, '|', 1) END AS tv_provider,
    CASE WHEN partner_cd LIKE '%|syn' THEN 'syndicated' ELSE 'owned' END AS distribution,
    CASE WHEN device_type_nm = 'desktop' THEN 'web' WHEN device_type_nm = 'tv' THEN 'ctv' ELSE 'app' END AS platform,
    CASE WHEN primary_category_nm = 'Live Events' THEN 'live' ELSE 'vod' END AS episode_type
  FROM s_s0
),
s_s2 AS (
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
  FROM s_s1
),
s_s3 AS (
  SELECT * REPLACE (CASE WHEN episode_type = 'live' THEN video_init_cnt ELSE media_start_cnt END AS media_start_cnt),
    coalesce(category_level1_nm, 'other') AS daypart
  FROM s_s2
),
s_s4 AS (
  SELECT *,
    CASE WHEN air_date_et >= DATE '2024-09-01' THEN 'current' WHEN air_date_et >= DATE '2023-09-01' THEN 'prior' WHEN air_date_et IS NOT NULL THEN 'library' END AS season,
    CASE WHEN content_owner_nm = 'studio' THEN 'Y' ELSE 'N' END AS entertainment
  FROM s_s3
),
o_kept AS (
  SELECT * FROM video_hits
  WHERE feed IN ('ott')
    AND NOT coalesce(partner_cd IN ('portalone|syn', 'newswire|syn', 'searchco|syn',
                                    'clipshare|syn', 'boxstream|syn', '-'), false)
    AND NOT coalesce(report_suite = 'intl_suite_ca', false)
    AND NOT coalesce(brand_nm LIKE 'citynews_site_%', false)
    AND NOT coalesce(brand_nm LIKE '%sports_site_%', false)
),
o_s0 AS (
  SELECT h.*, 'ott' AS scope, c.video_title, c.series_nm, c.primary_category_nm,
         c.category_level1_nm, c.content_owner_nm, c.length_sec, c.air_ts_utc, c.updated_ts,
         CAST(timezone('America/New_York', c.air_ts_utc) AS DATE) AS air_date_et
  FROM o_kept h LEFT JOIN video_catalog c ON c.video_guid = h.video_guid
),
o_s1 AS (
  SELECT *,
    CASE WHEN duration_sec < 0 THEN 0 WHEN duration_sec > 14400 THEN 14400 ELSE duration_sec END AS watch_sec,
    coalesce(ad_duration_sec, 0) AS watch_ad_sec,
    CASE WHEN report_suite IN ('us_main', 'us_main_test') THEN 'US' ELSE 'Other' END AS region,
    CASE WHEN partner_cd LIKE '%|tve' THEN split_part(partner_cd, '|', 1) END AS tv_provider,
    CASE WHEN partner_cd LIKE '%|syn' THEN 'syndicated' ELSE 'owned' END AS distribution,
    CASE WHEN device_type_nm IN ('tv', 'desktop') THEN 'big screen' ELSE 'small screen' END AS platform,
    CASE WHEN primary_category_nm = 'Live Events' THEN 'live' ELSE 'vod' END AS episode_type
  FROM o_s0
),
o_s2 AS (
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
  FROM o_s1
),
o_s3 AS (
  SELECT * REPLACE (CASE WHEN episode_type = 'live' THEN video_init_cnt ELSE media_start_cnt END AS media_start_cnt),
    coalesce(category_level1_nm, 'other') AS daypart
  FROM o_s2
),
o_s4 AS (
  SELECT *,
    CASE WHEN air_date_et >= DATE '2024-09-01' THEN 'current' WHEN air_date_et >= DATE '2023-09-01' THEN 'prior' WHEN air_date_et IS NOT NULL THEN 'library' END AS season,
    CASE WHEN content_owner_nm = 'studio' THEN 'Y' ELSE 'N' END AS entertainment
  FROM o_s3
),
a_kept AS (
  SELECT * FROM video_hits
  WHERE feed IN ('site', 'ott')
    AND NOT coalesce(partner_cd IN ('portalone|syn', 'newswire|syn', 'searchco|syn',
                                    'clipshare|syn', 'boxstream|syn', '-'), false)
    AND NOT coalesce(report_suite = 'intl_suite_ca', false)
    AND NOT coalesce(brand_nm LIKE 'citynews_site_%', false)
    AND NOT coalesce(brand_nm LIKE '%sports_site_%', false)
),
a_s0 AS (
  SELECT h.*, 'all' AS scope, c.video_title, c.series_nm, c.primary_category_nm,
         c.category_level1_nm, c.content_owner_nm, c.length_sec, c.air_ts_utc, c.updated_ts,
         CAST(timezone('America/New_York', c.air_ts_utc) AS DATE) AS air_date_et
  FROM a_kept h LEFT JOIN video_catalog c ON c.video_guid = h.video_guid
),
a_s1 AS (
  SELECT *,
    CASE WHEN duration_sec < 0 THEN 0 WHEN duration_sec > 14400 THEN 14400 ELSE duration_sec END AS watch_sec,
    coalesce(ad_duration_sec, 0) AS watch_ad_sec,
    CASE WHEN report_suite = 'us_main' THEN 'US' ELSE 'Other' END AS region,
    CASE WHEN partner_cd LIKE '%|tve' THEN split_part(partner_cd, '|', 1) END AS tv_provider,
    CASE WHEN partner_cd LIKE '%|syn' THEN 'syndicated' ELSE 'owned' END AS distribution,
    CASE WHEN device_type_nm = 'desktop' THEN 'web' WHEN device_type_nm = 'tv' THEN 'ctv' ELSE 'app' END AS platform,
    CASE WHEN primary_category_nm = 'Live Events' THEN 'live' ELSE 'vod' END AS episode_type
  FROM a_s0
),
a_s2 AS (
  SELECT *,
    watch_sec + watch_ad_sec AS total_sec,
    CASE WHEN episode_type = 'live' AND watch_sec > 600 THEN 'Y' WHEN episode_type = 'vod' AND watch_sec * 10 > length_sec THEN 'Y' ELSE 'N' END AS qualified,
    CASE WHEN distribution = 'syndicated' THEN split_part(partner_cd, '|', 1) ELSE 'none' END AS partner,
    CASE WHEN length_sec >= 1200 THEN 'full episode' WHEN length_sec < 1200 THEN 'clip' END AS video_form,
    CASE WHEN behind_paywall_ind = 1 THEN 'paid' ELSE 'free' END AS paywall,
    CASE WHEN lower(trim(user_status_cd)) = 'subscriber' THEN 'Y' ELSE 'N' END AS subscriber,
    coalesce(mobile_device_nm, device_type_nm, 'unknown') AS device,
    coalesce(series_nm, 'unmatched') AS series_group,
    CASE WHEN video_guid IS NULL OR video_guid = 'unknown' THEN 'Y' ELSE 'N' END AS discard
  FROM a_s1
),
a_s3 AS (
  SELECT * REPLACE (CASE WHEN episode_type = 'live' THEN video_init_cnt ELSE media_start_cnt END AS media_start_cnt),
    coalesce(category_level1_nm, 'other') AS daypart
  FROM a_s2
),
a_s4 AS (
  SELECT *,
    CASE WHEN air_date_et >= DATE '2024-09-01' THEN 'current' WHEN air_date_et >= DATE '2023-09-01' THEN 'prior' WHEN air_date_et IS NOT NULL THEN 'library' END AS season,
    CASE WHEN content_owner_nm = 'studio' THEN 'Y' ELSE 'N' END AS entertainment
  FROM a_s3
)
SELECT * FROM s_s4
UNION ALL BY NAME
SELECT * FROM o_s4
UNION ALL BY NAME
SELECT * FROM a_s4
