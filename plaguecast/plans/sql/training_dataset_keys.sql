-- uses: ds=training_dataset
-- Identity, label and status columns of the training dataset.
SELECT record_id, lot_key, productivity_lot_key, target_rainy_year, target, target_status FROM ds
