SELECT session_uid, api_session_id, site, station_id, connection_time, disconnect_time, done_charging_time,
       kwh_delivered, user_id, updated_at,
       u.kwh_requested, u.miles_requested, u.wh_per_mile, u.minutes_available, u.requested_departure,
       u.payment_required, u.modified_at AS input_modified_at
FROM (SELECT *, unnest(CASE WHEN user_inputs IS NULL OR len(user_inputs) = 0 THEN [NULL] ELSE user_inputs END) AS u
      FROM session_meta)
