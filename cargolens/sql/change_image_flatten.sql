-- Each change row's image fields as value and type-tag columns.
SELECT event_id, seq_nbr,
  json_extract_string(new_image, '$.FK_OrderNo.' || json_keys(new_image, '$.FK_OrderNo')[1]) AS FK_OrderNo_value,
  json_keys(new_image, '$.FK_OrderNo')[1] AS FK_OrderNo_tag,
  json_extract_string(new_image, '$.FK_OrderStatusId.' || json_keys(new_image, '$.FK_OrderStatusId')[1]) AS FK_OrderStatusId_value,
  json_keys(new_image, '$.FK_OrderStatusId')[1] AS FK_OrderStatusId_tag,
  json_extract_string(new_image, '$.EventDateTime.' || json_keys(new_image, '$.EventDateTime')[1]) AS EventDateTime_value,
  json_keys(new_image, '$.EventDateTime')[1] AS EventDateTime_tag,
  json_extract_string(new_image, '$.ProcessState.' || json_keys(new_image, '$.ProcessState')[1]) AS ProcessState_value,
  json_keys(new_image, '$.ProcessState')[1] AS ProcessState_tag,
  json_extract_string(new_image, '$.UUid.' || json_keys(new_image, '$.UUid')[1]) AS UUid_value,
  json_keys(new_image, '$.UUid')[1] AS UUid_tag
FROM milestone_changes
