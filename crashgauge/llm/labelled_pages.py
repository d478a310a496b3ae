"""Hand-labelled synthetic pages in common layouts. Each main content block starts with ``CONTENT_MARK``."""

CONTENT_MARK = "¶"

_NEWS = """
<header><h1><a href=/>Harbour Times</a></h1><p>Independent reporting from the coast since 1921</p></header>
<nav><ul><li><a href=/n>News</a><li><a href=/s>Sport</a><li><a href=/c>Arts and culture</a><li>More</ul></nav>
<div class=ad>Two weeks of sunshine for less than you think. Book your island holiday before Friday.</div>
<article><h1>¶Ferry returns after winter repairs</h1>
<p>¶The island ferry sailed again on Monday, four months after a storm tore the loading ramp from its hinges and left
three hundred residents dependent on a borrowed fishing boat.
<p>¶It left on time.<p>¶Nobody cheered.
<div class=advert>Sponsored: the mattress that everybody is talking about now comes with free delivery.</div>
<p>¶The <a href=/council>harbour council</a> will publish the cost next week.
<p><a href=/more>Read all our stories about the ferry</a>
<p>¶Fares stay the same.</article>
<aside><h2>Most read</h2><p>A retired teacher has counted every gull on the north pier for thirty years, and has
finally explained why.</aside>
<footer><p>Copyright Harbour Times. No part of this site may be reproduced without written permission.
<p><a href=/p>Privacy</a> <a href=/t>Terms</a></footer>
"""

_BLOG = """
<div id=cookie-notice>We use cookies to remember your settings and to count visitors. By continuing to browse this site
you agree to that, and you can change your mind at any time in the settings.</div>
<main><article><header><h1>¶A loaf without kneading</h1><p>Posted on 3 March in <a href=/b>Baking</a></header>
<h2>¶Ingredients</h2><ul><li>¶Flour<li>¶Warm water<li>¶Salt<li>¶A pinch of dried yeast</ul>
<h2>¶Method</h2><p>¶Stir everything together in the evening, cover the bowl and forget about it. In the morning fold the
dough twice, let it rest while the oven heats, and bake it in a covered pot.
<p>¶That is all.<div class=share>Share this recipe</div>
<ul><li><a href=/1>Rye for beginners</a><li><a href=/2>Why your crust is soft</a></ul></article>
<section id=comments><h2>Three comments</h2>
<article><p>I tried this last weekend with half wholemeal flour and it came out rather flat, but the taste was wonderful
and the children ate it all before lunch, so I will certainly make it again.</article>
<article><p>Lovely!</article><article><p>Can the dough be frozen after the first night?</article>
<form><p>Leave a reply<p>Your address will not be published.</form></section></main>
"""

_POEM = """
<div><a href=/>Home</a> <a href=/poets>Poets</a></div><div>A poem for every day of the year</div>
<article><h1>¶Thaw</h1><p>¶Drip.<p>¶The gutter clears its throat.<p>¶All night<p>¶the roof lets go
<p>¶of what it held since autumn, slate by slate.<p>¶Listen.</article>
<div>Our anthology of the hundred best loved poems of the decade is now in all good bookshops, and members who order it
before the end of the month get a signed copy and free postage.</div><div>Back to top</div>
"""

_NAMED_DIVS = """
<div id=header><div>Garden Notes</div><div class=menu><a href=/a>Vegetables</a> | <a href=/b>Fruit</a></div></div>
<div class=breadcrumb>You are here: <a href=/>Home</a></div>
<div id=content><div class=post><h2>¶Pruning old apple trees</h2>
<div>¶An old tree should never lose more than a quarter of its crown in one winter, or it answers with a thicket of
shoots that bear nothing.</div><div>¶Start with dead wood.</div><div>¶Then stop, step back and look at the shape.</div>
<div>Filed under <a href=/f>fruit trees</a>, <a href=/w>winter jobs</a></div></div>
<div class=related><div>You may also like our long guide to grafting, with drawings of every cut.</div></div></div>
<div id=sidebar><h3>About me</h3><div>I have kept an allotment behind the railway for twenty years and write down what
works, what fails and what the pigeons take, mostly so that I remember it myself next spring.</div></div>
<div>Served in 0.2 seconds</div><div id=footer>Garden Notes, all rights reserved</div>
"""

_TABLE_LAYOUT = """
<table><tr><td>Valley Railway Society</td><td><a href=/j>Join us</a></td></tr>
<tr><td><a href=/1>Timetable</a><p><a href=/2>Our engines</a><p><a href=/3>How to find us</a></td>
<td><h1>¶The line and its history</h1>
<p>¶The railway opened to carry slate from the quarries down to the sea, and for sixty years it hardly saw a passenger.
When the last quarry closed the rails were left where they lay, because lifting them cost more than they were worth.
<p>¶Volunteers cleared the first mile with hand tools and ran a borrowed engine along it on summer weekends, collecting
fares in a biscuit tin.
<p>¶Today the trains reach the upper lake again, and the workshop restores carriages for other lines as well as for our
own, using the drawings that were found in the station attic.</td></tr>
<tr><td><a href=/m>Write to the secretary</a></td><td>Last updated in May</td><td>Visitor number 48213</td></tr></table>
"""

_MANUAL = """
<div role=navigation><p>Contents<p><a href=/i>Installing</a><p><a href=/u>First steps</a></div>
<div role=alert>You are reading the manual of an old version.</div>
<main><h1>¶Backups</h1><p>¶A backup copies every changed file to the <a href=/v>vault</a>.
<h2>¶Options</h2><table><tr><th>¶Name<th>¶Meaning<tr><td>¶quiet<td>¶Print nothing but errors.</table>
<pre>¶backup --quiet notes</pre><p>¶See <a href=/r>restoring</a> for the way back.
<p>¶Large files are cut into pieces, and only the pieces that changed are sent, so a second backup is usually quick.
<div><a href=/p>Previous page</a> <a href=/n>Next page</a></div>
<form><p>Was this page helpful to you?</form></main><footer>Built with care</footer>
"""

_DIRECTORY = """
<h2>Links</h2><ul><li><a href=/1>Tide tables for the whole of the northern coast, with sunrise and sunset times for
every day of this year and the next, and notes on the safest crossings</a>
<li><a href=/2>Weather</a> (updated hourly)<li><a href=/3>Bus routes and fares</a><li>New: <a href=/4>Walking maps</a>
</ul><p>Page 1 of 12<p><a href=/5>Next</a><p>Suggest a link by writing to the office.<p><a href=/6>Contact</a>
"""

_PLAIN_DIVS = """
<div><a href=/>Start</a></div><div><a href=/l>Log in</a> or <a href=/r>register</a></div><div>Tuesday, 9 June</div>
<h1>¶Why bees dance</h1>
<div>¶A forager that has found good flowers returns to the dark hive and walks a figure of eight on the comb, shaking
her body on the straight run in the middle. The angle of that run tells the others which way to fly.</div>
<div>¶Its length tells them how far.</div>
<div>¶The dancer even corrects for the movement of the sun while she has been indoors, which took
<a href=/k>researchers</a> many summers of painting dots on bees to believe, and longer still to explain.</div>
<h2>¶Dialects</h2>
<div>¶Bees from different regions use different scales for distance, so a mixed colony at first sends its workers to the
wrong meadow, until they learn to understand each other.</div>
<div><a href=/x>More about insects</a></div><div>All rights reserved.</div>
"""

_INTERVIEW = """
<header><h1>The Long Table</h1></header><div class=banner>Subscribe today and get three issues free.</div>
<div>Free shipping on all back issues this week only</div>
<article><h2>¶Ten questions for a lighthouse keeper</h2><p>¶Were you lonely?<p>¶Never.<p>¶What did you miss the most?
<p>¶Trees, and the sound of other people moving about in the morning.<p>¶And now?
<p>¶Now I miss the light. I still wake when it should be turning, and I lie there counting the seconds between the
flashes that do not come, until my neighbour starts the van.
<aside>Did you know? The tower has 214 steps.</aside><p>¶Would you go back?<p>¶Tomorrow.
<footer>This interview was shortened and edited for clarity.</footer></article>
<div>Next issue: the last glassblower</div><div class=newsletter><h3>Stay in touch</h3>
<p>Get our best stories in your inbox every Sunday morning. No spam, and you can leave whenever you like.</div>
"""

_BRIEF = """
<nav><a href=/>Front page</a></nav><div class=promo>Win a bicycle.</div>
<article><p>¶The bridge is closed until noon.</article><footer>Town Hall</footer>
"""

_NOT_FOUND = """
<header><a href=/>Shop</a></header><div class=notice><h1>Nothing here</h1>
<p>The page that you asked for has moved or never existed. Try the search, or go back to where you came from.</div>
<footer>Prices include tax. Delivery takes three to five working days, and anything can be returned within a month as
long as it is unused and still in its box.</footer>
"""

_ESSAY = """
<h1>¶On walking slowly</h1>
<p>¶There is a speed below which a street stops being a way to somewhere else and becomes a place, and it is a good deal
slower than most of us can bear.
<p>¶I found it by accident, on crutches, in a wet November.
<p>¶By the time the plaster came off I knew every doorstep between my flat and the library, and several of the people
behind them, and I was in no hurry to be cured.
<p><a href=/e>Other essays</a>
"""

_ENCYCLOPEDIA = """
<div>Please consider a small donation</div><div>From the free guide to rivers that anyone may improve</div>
<article><header><h1>¶The upper course of the Marl and its tributaries</h1></header>
<p>¶The Marl rises on <a href=/h>Heather Moor</a> and joins the <a href=/o>Great Ouzel</a> below <a href=/k>Kilnby</a>.
<p>¶Its mills once ground <a href=/f>flint for the potteries</a> of the <a href=/l>lower valley</a>, and later corn.
<p>¶It is <a href=/n>not navigable</a> above the weir.
<p>¶Otters returned after the <a href=/t>tannery at Kilnby</a> closed.
<ul><li><a href=/r>List of rivers</a><li><a href=/m>List of mills</a></ul></article>
<div>Text is available to all</div><div>This page was last changed by a volunteer some days ago.</div>
"""

_REVIEW = """
<div class=consent>We and our partners store information on your device to show you offers that match your interests
and to learn how our pages are used. You decide what we may do.</div>
<header><h1>Gear Weekly</h1></header><div>Sale ends at midnight</div>
<div>Hand-picked offers from shops that we trust, updated daily</div><div>Advertisement</div>
<article><header><h1>¶A tent for people who hate putting up tents</h1><p>Five minutes to read</header>
<p>¶It opens by itself.<p>¶Folding it away again took two adults, a video and most of a Sunday morning.</article>
<div>Prices may have changed</div><div>We earn a little when you buy through our links.</div>
"""

_DIARY = """
<div>Postcards from a narrow boat</div><div><a href=/>Home</a></div><div><a href=/a>Archive</a></div>
<div>¶We left the mooring at seven and had the first nine locks to ourselves, with mist on the water and a heron that
kept flying one bridge ahead of us.</div>
<div>¶Then the engine stopped.</div><div>¶Rope again.</div>
<div>¶I spent an hour with my arm in the weed hatch, sawing at somebody's old washing line with the bread knife, while a
queue of very polite holidaymakers formed behind us.</div><div>¶We had toast for supper.</div>
<div><a href=/o>Older entries</a></div><div><a href=/n>Newer entries</a></div>
<div>All words and pictures belong to the crew, so please ask before you copy them.</div>
<div><a href=/f>Feed</a></div>
"""

_COUNCIL = """
<div>This site works best with cookies, which you accept by reading on.</div><div><a href=/ok>Accept</a></div>
<div><a href=/b>Bins</a> <a href=/p>Parking</a> <a href=/s>Schools</a></div>
<div>Our offices are open from nine to five on every working day.</div><div><a href=/c>Contact us</a></div>
<h1>¶Changes to garden waste</h1>
<p>¶From April the brown bin will be emptied every second week instead of every third, on the same day as your
recycling. There is no extra charge, and you do not need to register again.
<p>¶Soil and stones still do not belong in it.
<p>¶If your bin is damaged, leave it out with the lid open and the crew will replace it within ten days.
<p>¶Thank you for your help.
<div><a href=/a>Accessibility</a> <a href=/j>Jobs</a></div>
<div>Published by the borough council, Market Square, on behalf of all its services.</div>
"""

_LETTER = """
<nav><a href=/>Letters</a></nav><article><header><h1>¶More benches, please</h1></header>
<p>¶There is nowhere to sit between the station and the hospital, and it is uphill all the way.</article>
"""

_ROUND_UP = """
<div><a href=/>All issues</a></div>
<article><p>¶What we read this week.<p><a href=/1>The secret life of moss</a><p>¶Short and odd.
<p><a href=/2>Mending nets</a><p>¶A long portrait of the last three people in the harbour who can still do it by hand,
and of the apprentice that they share.<p><a href=/3>Night trains</a><p>¶Enjoy!<p><a href=/4>Last week</a></article>
"""

_STOREFRONT = """
<div>Millbrook Hardware</div><div>Open today until six</div><div>Basket: 0 items</div><div>Welcome, guest</div>
<div>Search</div><div><a href=/t>Tools</a> <a href=/p>Paint</a> <a href=/g>Garden</a></div>
<div>¶A wooden handle lasts for decades if it is rubbed with linseed oil every autumn and never left lying in wet grass,
and when it does break, a new one can be fitted in ten minutes.</div>
<div><a href=/m>More advice</a></div><div>Opening hours</div><div>Monday to Saturday</div><div>Find us</div>
<div>12 Mill Lane, behind the church</div><div>Cards accepted</div><div>Family owned since 1962</div>
"""

_SHORT_PAGES = (
    "<main><p>¶Sold out.</main>",
    "<main><p>¶We have moved.<p><a href=/n>Go to the new site</a></main>",
    "<article><p>¶The results of the spring raffle are in.<p><a href=/w>See the winners</a><p>¶Well done.</article>",
    "<article><p>¶Dear members,<p>¶the spring concert has moved to the school hall.<p>¶Bring a cushion.</article>",
    """<p>¶The meeting agreed to repaint the boathouse in its old colours, to buy two second-hand oars, and to leave the
    fees as they are for another year.""",
    """<p>¶To whoever took a green umbrella from the reading room on Friday: it leaks, but it was my grandfather's and I
    would be glad to have it back.<p>¶You can leave it with the librarian at any time, and nobody will ask you a single
    question about it, least of all me.""",
    """<p>¶The old footpath along the quarry edge is open again, now that the loose rock has been cleared and a handrail
    runs the whole way down.<p><a href=/m>Map</a>""",
)

LABELLED_PAGES = (
    _NEWS,
    _BLOG,
    _POEM,
    _NAMED_DIVS,
    _TABLE_LAYOUT,
    _MANUAL,
    _DIRECTORY,
    _PLAIN_DIVS,
    _INTERVIEW,
    _BRIEF,
    _NOT_FOUND,
    _ESSAY,
    _ENCYCLOPEDIA,
    _REVIEW,
    _DIARY,
    _COUNCIL,
    _LETTER,
    _ROUND_UP,
    _STOREFRONT,
    *_SHORT_PAGES,
)
