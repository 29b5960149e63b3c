-- Every line with its association and status under the current rules.
SELECT * FROM matches_by_version WHERE mapping_version = 'v2'
