WITH items AS (
    SELECT file_path, content ->> '$.meta.site' AS site, unnest(CAST(content -> '$.items' AS JSON[])) AS i
    FROM session_exports
    WHERE json_valid(content)
)
SELECT file_path,
       i ->> 'sessionId' AS session_uid,
       i ->> 'id' AS api_session_id,
       site,
       i ->> 'stationId' AS station_id,
       timezone('UTC', strptime(i ->> 'connectionTime', '%a, %d %b %Y %H:%M:%S GMT')) AS connection_time,
       timezone('UTC', strptime(i ->> 'disconnectTime', '%a, %d %b %Y %H:%M:%S GMT')) AS disconnect_time,
       timezone('UTC', strptime(i ->> 'doneChargingTime', '%a, %d %b %Y %H:%M:%S GMT')) AS done_charging_time,
       CAST(i ->> 'kWhDelivered' AS DOUBLE) AS kwh_delivered,
       i ->> 'userId' AS user_id,
       timezone('UTC', strptime(i ->> 'updatedAt', '%a, %d %b %Y %H:%M:%S GMT')) AS updated_at,
       list_transform(CAST(i -> 'userInputs' AS JSON[]), lambda r: {
           'kwh_requested': CAST(r ->> 'kWhRequested' AS DOUBLE),
           'miles_requested': CAST(r ->> 'milesRequested' AS INTEGER),
           'wh_per_mile': CAST(r ->> 'whPerMile' AS INTEGER),
           'minutes_available': CAST(r ->> 'minutesAvailable' AS INTEGER),
           'requested_departure': timezone('UTC', strptime(r ->> 'requestedDeparture', '%a, %d %b %Y %H:%M:%S GMT')),
           'payment_required': CAST(r ->> 'paymentRequired' AS BOOLEAN),
           'modified_at': timezone('UTC', strptime(r ->> 'modifiedAt', '%a, %d %b %Y %H:%M:%S GMT'))
       }) AS user_inputs
FROM items
