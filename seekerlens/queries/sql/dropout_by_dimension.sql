-- uses: dropout_profiles
SELECT dropout_stage, dimension, value, sum(users)::BIGINT AS users
FROM (UNPIVOT dropout_profiles ON device, source INTO NAME dimension VALUE value)
GROUP BY ALL
