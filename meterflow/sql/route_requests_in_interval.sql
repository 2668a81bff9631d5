-- Routing limited to each message's own reporting interval.
WITH m AS (
  SELECT *, trim(ReportingIntervalStart, ' ') AS t_s FROM messages
), mp AS (
  SELECT *, {time_parts:t_s:s} FROM m
), valid AS (
  SELECT poll_id, msg_no, RequestId, RequestIdentityType AS kind, {int_text:Id:BIGINT} AS id,
    ReportingIntervalStart AS raw_start, CAST({instant:s} AS DATE) AS start_d,
    ReportingTimeIntervalType AS unit, {int_text:ReportingIntervalDuration:INTEGER} AS dur
  FROM mp
), ok AS (
  SELECT *, CASE unit WHEN 'Day' THEN start_d + dur WHEN 'Week' THEN start_d + 7 * dur
                      WHEN 'Month' THEN CAST(start_d + to_months(dur) AS DATE)
                      WHEN 'Year' THEN CAST(start_d + to_months(12 * dur) AS DATE) END AS end_d
  FROM valid
), usable AS (
  SELECT * FROM ok
  WHERE raw_start IS NULL OR (start_d IS NOT NULL AND dur > 0 AND end_d IS NOT NULL)
), pairs AS (
  SELECT poll_id, msg_no, RequestId, raw_start, start_d, end_d, id AS sub FROM usable WHERE kind = 'SubscriptionId' AND id IS NOT NULL
  UNION ALL
  SELECT DISTINCT v.poll_id, v.msg_no, v.RequestId, v.raw_start, v.start_d, v.end_d, f.SubscriptionId FROM usable v JOIN fact f
    ON v.kind = 'EnrollmentId' AND f.EnrollmentId = v.id WHERE f.SubscriptionId IS NOT NULL
  UNION ALL
  SELECT DISTINCT v.poll_id, v.msg_no, v.RequestId, v.raw_start, v.start_d, v.end_d, f.SubscriptionId FROM usable v JOIN fact f
    ON v.kind = 'AccountId' AND f.AccountId = v.id WHERE f.SubscriptionId IS NOT NULL
)
SELECT poll_id, msg_no, RequestId, {served} FROM pairs JOIN fact ON fact.SubscriptionId = pairs.sub
WHERE raw_start IS NULL OR (UsageDatedt >= start_d AND UsageDatedt < end_d)
