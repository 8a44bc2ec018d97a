WITH RECURSIVE points AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), components AS (
    SELECT vec_id, unnest(vector) AS component, generate_subscripts(vector, 1) AS place FROM points
), drawn AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INTEGER AS cluster FROM points
), centroids AS (
    SELECT 0 AS step, cluster, place, component AS centre FROM drawn JOIN components USING (vec_id) WHERE cluster < 16
    UNION ALL (
        WITH distances AS (
            SELECT vec_id, cluster, sum((component - centre) * (component - centre)) AS distance
            FROM centroids JOIN components USING (place)
            GROUP BY ALL
        ), nearest AS (
            SELECT vec_id, first(cluster ORDER BY distance, cluster) AS cluster FROM distances GROUP BY vec_id
        ), means AS (
            SELECT cluster, place, floor(sum(component) / count(*))::BIGINT AS mean
            FROM nearest JOIN components USING (vec_id)
            GROUP BY ALL
        )
        SELECT step + 1, cluster, place, coalesce(mean, centre)
        FROM centroids LEFT JOIN means USING (cluster, place)
        WHERE step < 3
    )
), settled AS (
    FROM centroids WHERE step = 3
), assigned AS (
    SELECT vec_id, cluster, sum((component - centre) * (component - centre))::BIGINT AS distance
    FROM settled JOIN components USING (place)
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
), digests AS (
    SELECT cluster, sha256(string_agg(centre::VARCHAR, ',' ORDER BY place)) AS centroid_sha256 FROM settled GROUP BY ALL
)
SELECT vec_id,
       cluster,
       distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       centroid_sha256
FROM assigned JOIN digests USING (cluster)
