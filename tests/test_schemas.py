"""Output column names and types of the registered jobs stay as published."""

from __future__ import annotations

import pytest

from assetlens.plans import equipment, ingest, questions, search, usage

JOBS = {
    "work_order_summary": equipment.work_order_summary, "maintenance_insights": equipment.maintenance_insights,
    "equipment_360": equipment.equipment_360, "etl_cost": usage.etl_cost, "etl_cost_all": usage.etl_cost_all,
    "specification_cells": equipment.specification_cells, "test_summary": equipment.test_summary,
    "retrieve_passages": search.retrieve_passages, "approximate_retrieval": search.approximate_retrieval,
    "shape_parsed_equipment": ingest.shape_parsed_equipment, "search_chunks": search.search_chunks,
    "chunk_quality_report": search.chunk_quality_report, "inventory_changes": equipment.inventory_changes,
    "widest_temperature_range": questions.widest_temperature_range, "conditional_count": questions.conditional_count,
    "risk_level_counts": questions.risk_level_counts, "audit_tables": ingest.audit_tables,
    "refresh_equipment": ingest.refresh_equipment, "sync_search_index": search.sync_search_index,
    "continuous_index_sync": search.continuous_index_sync, "index_changes": search.index_changes,
}

SCHEMAS = {
    "work_order_summary": "asset_id string, total_work_orders bigint, completed_work_orders bigint, open_work_orders bigint, emergency_repairs bigint, corrective_repairs bigint, preventive_maintenance_count bigint, total_labor_hours double, total_parts_cost_usd double, total_downtime_hours double, avg_labor_hours_per_wo double, last_completed_wo date, next_scheduled_wo date, critical_priority_count bigint, high_priority_count bigint",
    "maintenance_insights": "asset_id string, model_number string, equipment_type string, manufacturer string, serial_number string, operational_status string, facility_name string, city string, region string, total_work_orders bigint, completed_work_orders bigint, open_work_orders bigint, emergency_repairs bigint, corrective_repairs bigint, preventive_maintenance_count bigint, total_labor_hours double, total_parts_cost_usd double, total_downtime_hours double, avg_labor_hours_per_wo double, last_completed_wo date, next_scheduled_wo date, critical_priority_count bigint, high_priority_count bigint, total_maintenance_cost_usd double, certification_id string, certification_status string, safety_rating string, compliance_standards string, risk_level string, last_inspection_date date, next_inspection_due date, inspection_status string, contract_status string, sla_response_hours int",
    "equipment_360": "asset_id string, serial_number string, inventory_model_number string, equipment_type string, equipment_type_code string, manufacturer string, facility_id string, facility_name string, city string, state_province string, country string, region string, facility_type string, operational_status string, install_location string, voltage_rating string, inventory_ip_rating string, purchase_date date, purchase_price_usd double, warranty_expiration date, last_inspection_date date, next_inspection_due date, warranty_status string, inspection_status string, certification_id string, certification_status string, safety_rating string, certified_ip_rating string, material_type string, weight_kg double, operating_temp_min_c double, operating_temp_max_c double, compliance_standards string, certified_model_number string, certification_document string, has_certification boolean, contract_id string, contract_type string, contract_status string, sla_response_hours int, contract_annual_value_usd double",
    "etl_cost": "usage_date date, sku_name string, billing_origin_product string, usage_unit string, total_dbus decimal(38,4), estimated_cost_usd decimal(38,2)",
    "etl_cost_all": "pipeline_id string, usage_date date, sku_name string, billing_origin_product string, usage_unit string, total_dbus decimal(38,4), estimated_cost_usd decimal(38,2)",
    "specification_cells": "file_path string, table_index int, row_index int, column_index int, header string, value string",
    "test_summary": "file_path string, tests_run bigint, tests_passed bigint, tests_failed bigint, pass_rate double",
    "retrieve_passages": "question_id bigint, rank int, chunk_id string, score double, source_uri string, chunk_pages string",
    "approximate_retrieval": "question_id bigint, rank int, chunk_id string, score double",
    "shape_parsed_equipment": "file_path string, file_size_bytes bigint, _ingested_at timestamp, file_name string, document_text string, parse_version string, num_pages int, num_tables int, num_figures int, num_text_blocks int, table_contents array<string>, figure_descriptions array<string>, parsed_doc string, _parsed_at timestamp",
    "search_chunks": "chunk_id string, chunk_position int, chunk_to_retrieve string, chunk_to_embed string, chunk_pages string, source_uri string, file_metadata struct<path:string,modificationTime:timestamp,length:bigint>, _processed_at timestamp, _ingest_date date",
    "chunk_quality_report": "rule string, passed_rows bigint, failed_rows bigint",
    "inventory_changes": "asset_id string, change_type string, operational_status string, next_inspection_due date, exported_at timestamp",
    "widest_temperature_range": "rank int, equipment_type string, avg_operating_temp_range_c double",
    "conditional_count": "conditional_asset_rows bigint, conditional_certificates bigint",
    "risk_level_counts": "risk_level string, view_rows bigint, distinct_assets bigint",
    "audit_tables": "table_name string, row_count bigint",
    "refresh_equipment": "dataset string, row_count bigint",
    "sync_search_index": "chunk_id string, chunk_to_embed string, embedding array<float>, embedding_model string, reembedded boolean, synced_at timestamp",
    "continuous_index_sync": "chunk_id string, chunk_to_embed string, embedding array<float>, reembedded boolean",
    "index_changes": "chunk_id string, change_type string, chunk_to_embed string",
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_schema(spark, sf_dir, name):
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in JOBS[name](spark, sf_dir).schema.fields)
    assert got == SCHEMAS[name]
