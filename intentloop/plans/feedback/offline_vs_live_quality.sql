SELECT v.model_name, v.version, v.stage, live.n_pairs,
       live.f1_macro AS live_f1_macro, live.f1_weighted AS live_f1_weighted,
       v.f1_macro AS offline_f1_macro, v.f1_weighted AS offline_f1_weighted
FROM {{live_slice_metrics}} live
JOIN {{scored_versions}} v
  ON v.model_name = live.model_name AND v.version::VARCHAR = live.model_version
WHERE live.scope = 'version'
