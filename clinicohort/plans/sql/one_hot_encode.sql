SELECT labevent_id,
  CAST(coalesce(priority = 'ROUTINE', false) AS INT) AS "priority_ROUTINE",
  CAST(coalesce(priority = 'STAT', false) AS INT) AS "priority_STAT",
  CAST(coalesce(flag = 'abnormal', false) AS INT) AS flag_abnormal
FROM labevents
