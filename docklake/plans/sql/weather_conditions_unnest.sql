SELECT poll_id, condition.key::INT AS condition_index, region_id, condition.value ->> '$.main' AS weather_main,
       condition.value ->> '$.description' AS weather_description, fetched_at AS _extracted_at
FROM (SELECT * FROM weather_verdicts WHERE reason IS NULL), json_each(body, '$.weather') condition
