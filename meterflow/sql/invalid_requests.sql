-- Messages with an unknown identity type or a non-integer id.
SELECT poll_id, msg_no, RequestId,
  CASE WHEN coalesce(RequestIdentityType IN ('SubscriptionId', 'AccountId', 'EnrollmentId'), false)
       THEN 'invalid_id' ELSE 'unknown_identity_type' END AS reason
FROM messages
WHERE NOT coalesce(RequestIdentityType IN ('SubscriptionId', 'AccountId', 'EnrollmentId'), false)
   OR {int_text:Id:BIGINT} IS NULL
