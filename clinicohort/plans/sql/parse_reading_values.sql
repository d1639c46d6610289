SELECT labevent_id, value,
  CASE
    WHEN v = '<0.1' THEN 0.0
    WHEN regexp_matches(v, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(v AS DOUBLE)
  END AS parsed
FROM (SELECT labevent_id, value, regexp_replace(value, '^\s+|\s+$', '', 'g') AS v FROM labevents)
