-- The exchange-rate service's responses with their records, and whether they are usable.
SELECT * EXCLUDE (payload),
       coalesce(http_status = 200 AND len(records) > 0
                AND list_bool_and([coalesce(json_type(record), '') = 'OBJECT'
                                   FOR record IN records]),
                false) AS usable
FROM (SELECT *, CASE WHEN json_valid(payload) THEN json_extract(payload, '$[*]') END AS records
      FROM fx_responses)
