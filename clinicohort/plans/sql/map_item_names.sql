-- Bedside and lab readings named by the item dictionary.
SELECT 'chartevents' AS source, e.row_id AS reading_id, e.subject_id, e.itemid, i.label, e.charttime, e.valuenum
FROM chartevents e JOIN d_items i ON e.itemid = i.itemid
UNION ALL
SELECT 'labevents', e.labevent_id, e.subject_id, e.itemid, i.label, e.charttime, e.valuenum
FROM labevents e JOIN d_items i ON e.itemid = i.itemid
