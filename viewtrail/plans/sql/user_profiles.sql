-- The distinct profiles in the kept views, and how many each user has.
SELECT *, count(*) OVER (PARTITION BY user_id) AS n_profiles
FROM (SELECT DISTINCT user_id, user_type, member_level FROM $kept_views)
