-- uses: user_lifecycle user_scores engagement_segments
SELECT user_lifecycle.*, relevance_score, engagement_segment, recruiter_response_rate
FROM user_lifecycle JOIN user_scores USING (user_id) JOIN engagement_segments USING (user_id)
