-- Spine rows with store, scene and brand names through the bridge table.
WITH spine AS (SELECT mid AS MID, 2 AS t FROM mac_devices UNION SELECT mid, prdct_type FROM mac_admin)
SELECT spine.MID, b.store_id AS STORE_ID, s.ground_nm AS STORE_NM, s.tag_nm AS TAG_NM, s.sub_tag_nm AS SUB_TAG_NM,
       s.sub_scene_catgy_nm AS SUB_SCENE_CATGY_NM, s.sub_scene_nm AS SUB_SCENE_NM, s.brnd_nm AS BRND_NM, s.sub_brnd_nm AS SUB_BRND_NM
FROM spine LEFT JOIN mac_stores b ON spine.MID = b.mid LEFT JOIN store_info s ON b.store_id = s.id
