-- The prediction calls with their ticket text and their label, where they have one.
SELECT *, TRY_CAST(body AS JSON) AS ticket, TRY_CAST(response AS JSON) AS reply,
       CASE WHEN json_type(ticket, '$.text') = 'VARCHAR' THEN ticket ->> '$.text' END AS input_text,
       coalesce(reply ->> '$.predictions[0]', reply ->> '$.category', reply ->> '$.prediction')
           AS predicted_category
FROM predict_calls
