SELECT call_id, item_no::INT AS item_no, e ->> '$.name.common' AS common_name,
       e ->> '$.name.official' AS official_name,
       coalesce(e ->> 'region', 'N/A') AS region,
       coalesce(e ->> 'subregion', 'N/A') AS subregion,
       coalesce(e ->> '$.capital[0]', 'N/A') AS capital,
       coalesce(CASE WHEN json_type(e, '$.population') LIKE '%INT'
                     THEN try_cast(e ->> 'population' AS BIGINT) END, 0) AS population,
       coalesce(try_cast((e -> 'area')::VARCHAR AS DOUBLE), 0) AS area_km2,
       coalesce(json_keys(e, '$.currencies')[1], 'N/A') AS currency,
       coalesce((e -> '$.currencies.*')[1] ->> 'name', 'N/A') AS currency_name,
       coalesce(list_aggregate(e ->> '$.languages.*', 'string_agg', ', '), 'N/A') AS languages,
       e ->> '$.timezones[*]' AS timezones
FROM json_responses, unnest(doc -> '$[*]') WITH ORDINALITY AS countries(e, item_no)
WHERE endpoint = 'countries'
