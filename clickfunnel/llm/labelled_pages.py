"""Web pages made up for training, each with the blocks that are its main text.

They stand for common layouts: with and without content elements, with short
paragraphs between long ones, link lists within and beside the text, notices,
forms and reader comments.
"""

LONG = (
    "The river rose for three days before the town council decided to open the old gates, and by then most of the "
    "lower streets were already under water up to the window sills."
)
MORE = (
    "Engineers measured the flow at four bridges every hour, wrote the figures on a board in the market hall, and "
    "compared them with those of the great flood sixty years ago."
)
SHORT = "Nobody was hurt."
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/sport">Sport today</a></li></ul>'
LEGAL = "All rights reserved. Reproduction of any part needs written permission of the publisher."
OFFER = "Save up to half the price on garden furniture this week only, while stocks last."

PAGES = [
    (f"<nav>{MENU}</nav><article><h1>Flood in town</h1><p>{LONG}</p><p>{SHORT}</p><p>{MORE}</p></article><footer>{LEGAL}</footer>",
     {"Flood in town", LONG, SHORT, MORE}),
    (f'<div class="ad">{OFFER}</div><article><h1>Gates open</h1><p>{SHORT}</p><p>Yes.</p></article><footer>Contact</footer>',
     {"Gates open", SHORT, "Yes."}),
    (f'<nav>{MENU}</nav><main><h1>Links of the week</h1><p><a href="/a">Rain</a></p><p><a href="/b">Snow and ice</a></p></main><aside>{LONG}</aside>',
     {"Links of the week", "Rain", "Snow and ice"}),
    (f'<div class="menu">{MENU}</div><div class="post-body"><p>{MORE}</p><p>{SHORT}</p></div><div class="comments"><p>{LONG}</p><p>Great read!</p></div>',
     {MORE, SHORT}),
    (f'<div class="cookie-notice">We use cookies to make this site better for you.</div><article><p>{LONG}</p><div class="ad">{OFFER}</div><p>{MORE}</p></article>',
     {LONG, MORE}),
    (f"{MENU}<div><p>{LONG}</p><p>{MORE}</p><p>{LONG} {MORE}</p></div><div>Imprint</div>", {LONG, MORE, f"{LONG} {MORE}"}),
    (f"<table><tr><td>{MENU}</td><td><p>{MORE}</p><p>{LONG}</p></td></tr></table><p>Back to top</p>", {MORE, LONG}),
    (f'<p><a href="/1">First</a> <a href="/2">Second</a></p><p>{LONG}</p><p>{SHORT}</p><p>{MORE}</p><p><a href="/n">Next page</a></p>',
     {LONG, SHORT, MORE}),
    (f'<header><p>{OFFER}</p></header><main><p>{SHORT}</p></main><form><p>Sign up for our letter and never miss a story again.</p></form>',
     {SHORT}),
    (f'<div><a href="/x">Top stories</a></div><div>{MORE}</div><div>{LONG}</div><div><a href="/y">More stories from this section</a></div>',
     {MORE, LONG}),
    (f"<div>{MENU}</div><div><h1>Flood in town</h1><p>{LONG}</p><h2>Gates open</h2><p>{MORE}</p><p>{SHORT}</p><p>{LONG}</p><h2>What comes next</h2>"
     f"<p>{SHORT}</p><p>{MORE}</p></div><div>Imprint</div><div>Contact</div>",
     {"Flood in town", LONG, "Gates open", MORE, SHORT, "What comes next"}),
    (f'<p><a href="/">Home</a></p><h1>Old bridges</h1><p>Three of them still stand.</p><p>{MORE}</p><h2>What to bring</h2><ul><li>Warm clothes</li>'
     f"<li>A torch and spare batteries</li><li>Water</li></ul><p>{LONG}</p><p>{LEGAL}</p>",
     {"Old bridges", "Three of them still stand.", MORE, "What to bring", "Warm clothes", "A torch and spare batteries", "Water", LONG}),
    (f"<h1>Rain</h1><p>{LONG}</p><h2>Causes</h2><p>{MORE}</p><h2>Damage</h2><ul><li>Roads</li><li>Two bridges</li><li>Cellars</li></ul><p>{LONG}</p>",
     {"Rain", LONG, "Causes", MORE, "Damage", "Roads", "Two bridges", "Cellars"}),
    (f"<p>Valley News</p><p>Monday edition</p>{MENU}<h1>The mill turns again</h1><p>{MORE}</p><p>{SHORT}</p><p>{LONG}</p><p>Imprint</p><p>Contact us</p><p>Terms of use</p>",
     {"The mill turns again", MORE, SHORT, LONG}),
    (f"<p>{LONG}</p><p>{MORE}</p>", {LONG, MORE}),
    (f"<div>{MENU}</div><div>{MORE}</div>", {MORE}),
    (f"{MENU}<h1>Snow</h1><p>{MORE}</p><h2>Ice</h2><p>{LONG}</p><h2>Thaw</h2><p>{MORE}</p><p>Imprint</p>", {"Snow", MORE, "Ice", LONG, "Thaw"}),
    (f"<h1>Wind</h1><p>{LONG}</p><h2>Hail</h2><p>{MORE}</p>", {"Wind", LONG, "Hail", MORE}),
]
