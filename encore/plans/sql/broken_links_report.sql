WITH ids AS (
    SELECT 'plays.songid' AS link, 'song' AS kind, CAST(songid AS VARCHAR) AS id FROM plays
    UNION ALL SELECT 'plays.mid' AS link, 'kiosk' AS kind, CAST(mid AS VARCHAR) AS id FROM plays
    UNION ALL SELECT 'plays.uid' AS link, 'user' AS kind, CAST(uid AS VARCHAR) AS id FROM plays
    UNION ALL SELECT 'user_logins.mid' AS link, 'kiosk' AS kind, CAST(mid AS VARCHAR) AS id FROM user_logins
    UNION ALL SELECT 'user_logins.uid' AS link, 'user' AS kind, CAST(uid AS VARCHAR) AS id FROM user_logins
    UNION ALL SELECT 'user_signups.reg_mid' AS link, 'kiosk' AS kind, CAST(reg_mid AS VARCHAR) AS id FROM user_signups
    UNION ALL SELECT 'user_signups.loc_id' AS link, 'area' AS kind, CAST(loc_id AS VARCHAR) AS id FROM user_signups
    UNION ALL SELECT 'mac_locations.mid' AS link, 'kiosk' AS kind, CAST(mid AS VARCHAR) AS id FROM mac_locations
    UNION ALL SELECT 'mac_stores.mid' AS link, 'kiosk' AS kind, CAST(mid AS VARCHAR) AS id FROM mac_stores
    UNION ALL SELECT 'mac_stores.store_id' AS link, 'store' AS kind, CAST(store_id AS VARCHAR) AS id FROM mac_stores
    UNION ALL SELECT 'mac_admin.scene_prvc_id' AS link, 'province' AS kind, CAST(scene_prvc_id AS VARCHAR) AS id FROM mac_admin
    UNION ALL SELECT 'mac_admin.scene_cty_id' AS link, 'city' AS kind, CAST(scene_cty_id AS VARCHAR) AS id FROM mac_admin
    UNION ALL SELECT 'mac_admin.scene_area_id' AS link, 'area' AS kind, CAST(scene_area_id AS VARCHAR) AS id FROM mac_admin
), known AS (
    SELECT 'song' AS kind, source_id AS id FROM song_docs
    UNION SELECT 'kiosk', CAST(mid AS VARCHAR) FROM mac_devices
    UNION SELECT 'kiosk', CAST(mid AS VARCHAR) FROM mac_admin
    UNION SELECT 'user', CAST(uid AS VARCHAR) FROM user_signups
    UNION SELECT 'store', CAST(id AS VARCHAR) FROM store_info
    UNION SELECT level, CAST(geo_id AS VARCHAR) FROM geo_names
), checked AS (
    SELECT link, i.id, coalesce(i.id, '') = '' AS blank, k.id IS NULL AS lost FROM ids i LEFT JOIN known k USING (kind, id)
)
SELECT link, count(*) AS total, count(*) FILTER (WHERE blank) AS blank, count(*) FILTER (WHERE lost AND NOT blank) AS broken,
       count(DISTINCT id) FILTER (WHERE lost AND NOT blank) AS broken_ids
FROM checked GROUP BY link
