-- uses: offline_batches
SELECT *, if(batch_no % 10 IN (2, 7), 'failed', 'sent') AS outcome FROM offline_batches
