"""DuckDB reference SQL for the model metrics queries."""


def _model_specific_column(cell_key: str, alias: str, *model_ids: str) -> str:
    return f"if(model_id IN {list(model_ids)}, coalesce(cells['{cell_key}'], ''), NULL) AS {alias}"


RECORD_METRICS = """
    SELECT model_id, cell, cell_value, write_id FROM metric_cells WHERE cell_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model_id, cell ORDER BY written_at DESC, write_id DESC) = 1"""

METRICS_REPORT = f"""
    SELECT model_id, coalesce(cells['name'], '') AS model_name,
        coalesce(cells['train_samples'], '0') AS train_samples,
        coalesce(cells['training_time'], '0') AS training_time,
        {_model_specific_column("rmse", "rmse", "model_a", "model_b")},
        {_model_specific_column("r2", "r2", "model_b")},
        {_model_specific_column("accuracy", "accuracy", "model_c")},
        {_model_specific_column("f1", "f1", "model_c")},
        {_model_specific_column("silhouette", "silhouette", "model_d")},
        {_model_specific_column("rank", "factor_rank", "model_a")},
        {_model_specific_column("regParam", "reg_param", "model_a")},
        {_model_specific_column("trees", "trees", "model_b", "model_c")},
        {_model_specific_column("depth", "depth", "model_b", "model_c")},
        {_model_specific_column("k", "k", "model_d")}
    FROM (SELECT model_id, map_from_entries(list((cell, cell_value))) AS cells
        FROM ({RECORD_METRICS}) GROUP BY model_id)
    WHERE model_id IN ('model_a', 'model_b', 'model_c', 'model_d')"""
