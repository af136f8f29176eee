-- Every activity row with the reasons it cannot feed the report.
SELECT *, list_filter([
  CASE WHEN activity_timestamp IS NULL THEN 'missing_activity_timestamp' END,
  CASE WHEN user_id IS NULL THEN 'missing_user_id' END,
  CASE WHEN activity_type IS NULL THEN 'missing_activity_type' END,
  CASE WHEN activity_type IS NOT NULL AND activity_type NOT IN
       ('view_product', 'add_to_cart', 'remove_from_cart', 'purchase', 'wishlist_add', 'login', 'logout', 'search')
       THEN 'unknown_activity_type' END,
  CASE WHEN activity_type = 'view_product' AND product_id IS NULL THEN 'view_without_product' END,
  CASE WHEN ingested_at < activity_timestamp THEN 'arrived_before_event' END], lambda x: x IS NOT NULL) AS reasons
FROM activity_log
