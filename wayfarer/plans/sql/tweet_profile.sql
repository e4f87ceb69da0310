-- Exact counts and time range over every tweet row.
SELECT count(*) AS n_rows,
       count(DISTINCT (created_ms, country_name, country_code, place_type, place_name, lang, user_name, screen_name,
                       tz_offset_s, n_friends, text, lat, lon)) AS n_distinct_rows,
       count(DISTINCT screen_name) AS n_posters,
       count(DISTINCT (country_code, place_type, place_name)) AS n_places,
       count(DISTINCT lang) AS n_langs, min(created_ms) AS first_ms, max(created_ms) AS last_ms
FROM tweets
