WITH ticks AS (
    SELECT message_id, max(epoch_us(published_at)) OVER (ORDER BY message_id) AS clock FROM sensor_messages
), hearings AS (
    SELECT message_id, asset_id, clock, lead(message_id) OVER robot AS resumed_message_id,
           coalesce(lead(clock) OVER robot, (SELECT max(clock) FROM ticks)) - clock AS silence_us
    FROM valid_messages JOIN ticks USING (message_id) WINDOW robot AS (PARTITION BY asset_id ORDER BY message_id)
)
SELECT message_id AS last_message_id, asset_id, make_timestamptz(hearings.clock) AS last_heard,
       make_timestamptz(later.clock) AS noticed_at, resumed_message_id, silence_us
FROM hearings ASOF JOIN (SELECT DISTINCT clock FROM ticks) AS later ON hearings.clock + 60000000 <= later.clock
WHERE silence_us >= 60000000
