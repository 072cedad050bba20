SELECT conv_id,
       list({'role': coalesce(role, ''), 'text': coalesce(text, '')}
            ORDER BY turn NULLS FIRST, coalesce(role, ''), coalesce(text, '')) AS turns
FROM conversations
GROUP BY conv_id
