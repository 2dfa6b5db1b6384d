-- uses: classify_responses
SELECT r.*, outcome = 'sent' AS ok FROM batch_replies r JOIN classify_responses USING (batch_id)
